-- One row per week, state and product.
SELECT data_inicial, estado, produto, count(*) AS n_areas,
    sum(greatest(num_postos, 0))::BIGINT AS total_stations, avg(preco_medio_revenda) AS mean_price,
    weighted_avg(preco_medio_revenda, if(num_postos > 0, num_postos, NULL)) AS weighted_price,
    min(preco_medio_revenda) AS min_price, max(preco_medio_revenda) AS max_price
FROM staged_prices
GROUP BY ALL
