-- Each version of each key's published price, and when it held.
WITH published AS (
    SELECT data_inicial::DATE AS week, estado, area_id, produto, issue_date,
        arg_max(preco_medio_revenda, (data_inicial, row_id)) AS price
    FROM price_feed
    WHERE data_inicial IS NOT NULL AND estado IS NOT NULL AND produto IS NOT NULL
        AND preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan'
    GROUP BY ALL
), changes AS (
    SELECT * FROM published
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY week, estado, area_id, produto ORDER BY issue_date)
)
SELECT week AS data_inicial, estado, area_id, produto, row_number() OVER issues AS version_no,
    price AS preco_medio_revenda, issue_date AS valid_from, lead(issue_date) OVER issues AS valid_to
FROM changes
WINDOW issues AS (PARTITION BY week, estado, area_id, produto ORDER BY issue_date)
