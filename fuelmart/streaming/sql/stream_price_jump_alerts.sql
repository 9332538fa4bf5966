-- Prices more than 5% away from the previous one of their series.
SELECT data_inicial, estado, area_id, produto, preco_medio_revenda,
    lag(data_inicial) OVER series AS previous_week,
    lag(preco_medio_revenda) OVER series AS previous_price,
    preco_medio_revenda / previous_price AS price_ratio,
    if(price_ratio > 1, 'rise', 'fall') AS direction
FROM staged_prices
WHERE preco_medio_revenda > 0
WINDOW series AS (PARTITION BY estado, area_id, produto ORDER BY data_inicial)
QUALIFY round(price_ratio, 9) NOT BETWEEN 0.95 AND 1.05
