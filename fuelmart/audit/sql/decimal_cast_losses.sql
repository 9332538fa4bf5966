-- What the cast to decimal does to the wholesale prices and margins in raw.
WITH cells AS (
    SELECT column_name, cell, regexp_extract(replace(cell, ',', '.'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS number
    FROM raw_prices UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (preco_medio_distribuicao, margem_media_revenda))
)
SELECT column_name,
    CASE WHEN cell IS NULL THEN 'missing'
        WHEN TRY_CAST(number AS DECIMAL(38, 9)) IS NULL THEN 'not_a_number'
        WHEN contains(cell, ',') THEN 'decimal_comma'
        WHEN round(TRY_CAST(number AS DECIMAL(38, 28)), 9) <> TRY_CAST(number AS DECIMAL(38, 28))
            THEN 'rounded'
        ELSE 'exact' END AS outcome,
    count(*) AS n_cells, count(DISTINCT cell) AS n_distinct, min(cell) AS least_text
FROM cells
GROUP BY ALL
