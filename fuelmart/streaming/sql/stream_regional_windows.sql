-- Regional prices in 28-day windows that start every Sunday.
SELECT window_start, window_start + 28 AS window_end, regiao, produto, count(*) AS n_rows,
    avg(preco_medio_revenda) AS mean_price, min(preco_medio_revenda) AS min_price,
    max(preco_medio_revenda) AS max_price
FROM (
    SELECT *, data_inicial - dayofweek(data_inicial)::INT - unnest([0, 7, 14, 21]) AS window_start
    FROM staged_prices WHERE regiao IS NOT NULL)
GROUP BY ALL
