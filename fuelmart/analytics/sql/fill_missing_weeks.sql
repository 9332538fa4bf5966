-- Each row repeated weekly until its series' next row.
WITH spans AS (
    SELECT *, coalesce(lead(data_inicial) OVER series - data_inicial, 1) AS days
    FROM staged_prices
    WINDOW series AS (PARTITION BY estado, area_id, produto ORDER BY data_inicial)
)
SELECT data_inicial + shift AS data_inicial, estado, area_id, produto, preco_medio_revenda,
    shift > 0 AS is_filled, data_inicial AS observed_on
FROM (SELECT *, unnest(range(0, days, 7))::INT AS shift FROM spans)
