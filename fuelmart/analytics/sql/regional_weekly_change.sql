-- Each region's weekly mean beside the one before.
SELECT produto, regiao, data_inicial, avg(preco_medio_revenda) AS mean_price,
    lag(data_inicial) OVER weeks AS previous_week, lag(mean_price) OVER weeks AS previous_price,
    round(mean_price - previous_price, 9) AS price_change
FROM staged_prices
WHERE regiao IS NOT NULL
GROUP BY produto, regiao, data_inicial
WINDOW weeks AS (PARTITION BY produto, regiao ORDER BY data_inicial)
