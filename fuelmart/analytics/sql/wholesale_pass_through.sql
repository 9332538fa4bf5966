-- The least-squares line of weekly retail on wholesale changes, per state and product.
WITH changes AS (
    SELECT estado, produto,
        (later.preco_medio_distribuicao - earlier.preco_medio_distribuicao)::DOUBLE AS x,
        round(later.preco_medio_revenda - earlier.preco_medio_revenda, 9) AS y
    FROM staged_prices AS later
    JOIN (SELECT * REPLACE (data_inicial + 7 AS data_inicial) FROM staged_prices) AS earlier
        USING (data_inicial, estado, area_id, produto)
    WHERE x IS NOT NULL
)
SELECT estado, produto, count(*) AS n_pairs,
    if(count(DISTINCT x) > 1, round(regr_slope(y, x), 9), NULL) AS slope,
    if(count(DISTINCT x) > 1, round(regr_intercept(y, x), 9), NULL) AS intercept,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, round(corr(y, x), 9), NULL) AS correlation
FROM changes
GROUP BY estado, produto
