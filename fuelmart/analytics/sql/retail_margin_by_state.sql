-- Wholesale prices and margins per state, product and year.
SELECT estado, produto, year(data_inicial) AS ano, count(*) AS n_rows,
    count(*) FILTER (known) AS n_known, sum(margem_media_revenda) FILTER (known) AS total_margin,
    avg(preco_medio_revenda) FILTER (known) AS mean_retail,
    avg(preco_medio_distribuicao) FILTER (known) AS mean_wholesale,
    total_margin / nullif(sum(preco_medio_revenda) FILTER (known), 0) AS margin_share
FROM (
    SELECT *, preco_medio_distribuicao IS NOT NULL AND margem_media_revenda IS NOT NULL AS known
    FROM staged_prices)
GROUP BY 1, 2, 3
