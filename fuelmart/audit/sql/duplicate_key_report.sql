-- The keys that raw holds more than once.
SELECT data_inicial::DATE AS data_inicial, estado, area_id, produto, count(*) AS n_rows,
    count(DISTINCT issue_date) AS n_issues,
    min(preco_medio_revenda) AS min_price, max(preco_medio_revenda) AS max_price,
    CASE WHEN count(DISTINCT row_id) = 1 THEN 'resent'
        WHEN count(DISTINCT preco_medio_revenda) = 1 THEN 'restated'
        ELSE 'conflict' END AS duplicate_kind
FROM raw_prices
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
