-- Each series' latest price, and its prices a week and a year earlier.
WITH aged AS (
    SELECT *, max(data_inicial) OVER (PARTITION BY estado, area_id, produto) - data_inicial AS days
    FROM staged_prices
)
SELECT estado, area_id, produto, max(data_inicial) AS latest_week,
    arg_max(preco_medio_revenda, data_inicial) AS latest_price,
    max(preco_medio_revenda) FILTER (days = 7) AS week_ago_price,
    arg_max(preco_medio_revenda, data_inicial) FILTER (days BETWEEN 364 AND 392) AS year_ago_price,
    (SELECT max(data_inicial) FROM staged_prices) - latest_week AS days_stale
FROM aged
GROUP BY estado, area_id, produto
