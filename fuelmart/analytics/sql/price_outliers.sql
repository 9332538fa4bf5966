-- Prices more than ten median distances from their week's median.
WITH centred AS (
    SELECT data_inicial, estado, area_id, produto, preco_medio_revenda,
        median(preco_medio_revenda) OVER (PARTITION BY data_inicial, produto) AS median_price
    FROM staged_prices
)
SELECT *,
    greatest(median(abs(preco_medio_revenda - median_price)) OVER market, 0.01) AS typical_distance
FROM centred
WINDOW market AS (PARTITION BY data_inicial, produto)
QUALIFY count(*) OVER market >= 3
    AND round(abs(preco_medio_revenda - median_price) / typical_distance, 6) > 10
