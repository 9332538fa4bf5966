-- Each week before and after merging raw into the weeks that recent issues touch.
WITH winners AS (
    SELECT * FROM raw_prices
    WHERE data_inicial::DATE IN (
        SELECT data_inicial::DATE FROM raw_prices WHERE issue_date > DATE '2023-12-18')
    QUALIFY row_number() OVER (PARTITION BY data_inicial::DATE, estado, area_id, produto
        ORDER BY data_inicial DESC, issue_date DESC, row_id DESC) = 1
), merged AS (
    SELECT * REPLACE (data_inicial::DATE AS data_inicial) FROM winners
)
SELECT data_inicial, count(row_id) > 0 AS rewritten,
    count(staged_prices.preco_medio_revenda) AS rows_before, count(*) AS rows_after,
    avg(coalesce(merged.preco_medio_revenda, staged_prices.preco_medio_revenda)) AS mean_price
FROM merged FULL JOIN staged_prices USING (data_inicial, estado, area_id, produto)
GROUP BY 1
