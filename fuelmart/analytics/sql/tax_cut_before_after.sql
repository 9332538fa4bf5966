-- Mean prices in the 56 days either side of 2022-07-01, for series present on both.
WITH sides AS (
    SELECT estado, area_id, produto, data_inicial >= DATE '2022-07-01' AS is_after,
        avg(preco_medio_revenda) AS price
    FROM staged_prices
    WHERE data_inicial - DATE '2022-07-01' BETWEEN -56 AND 55
    GROUP BY ALL
)
SELECT estado, produto, count(*) AS n_areas, avg(earlier.price) AS price_before,
    avg(later.price) AS price_after, round(price_after - price_before, 9) AS price_change
FROM sides AS earlier JOIN sides AS later USING (estado, area_id, produto)
WHERE later.is_after AND NOT earlier.is_after
GROUP BY estado, produto
