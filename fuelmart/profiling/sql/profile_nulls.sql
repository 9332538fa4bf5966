-- Nulls and NaNs per delivered column.
WITH missing AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (
            nullif(preco_medio_revenda::TEXT, 'nan') AS preco_medio_revenda,
            nullif(desvio_padrao_revenda::TEXT, 'nan') AS desvio_padrao_revenda)
        FROM price_feed)
)
SELECT column_name, n_null,
    round_even(n_null * 10000 / (SELECT count(*) FROM price_feed), 0) / 100 AS pct_null
FROM (UNPIVOT missing ON COLUMNS(*) INTO NAME column_name VALUE n_null)
WHERE n_null > 0
