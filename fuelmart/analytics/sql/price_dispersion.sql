-- Exact percentiles and extremes per week and product.
SELECT data_inicial, produto, count(*) AS n_rows, min(preco_medio_revenda) AS min_price,
    quantile_cont(preco_medio_revenda, 0.1) AS p10, quantile_cont(preco_medio_revenda, 0.5) AS p50,
    quantile_cont(preco_medio_revenda, 0.9) AS p90, max(preco_medio_revenda) AS max_price,
    first(area_id ORDER BY preco_medio_revenda, area_id) AS cheapest_area,
    first(area_id ORDER BY preco_medio_revenda DESC, area_id) AS dearest_area
FROM staged_prices
GROUP BY data_inicial, produto
