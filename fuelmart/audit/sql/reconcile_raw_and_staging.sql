-- Agreement of raw and staging per week.
WITH raw_keys (data_inicial, estado, area_id, produto, n_rows, raw_price) AS (
    SELECT data_inicial::DATE, estado, area_id, produto, count(*),
        arg_max(preco_medio_revenda, (data_inicial, issue_date, row_id))
    FROM raw_prices
    GROUP BY ALL
)
SELECT data_inicial, coalesce(sum(n_rows), 0)::BIGINT AS raw_rows,
    count(*) FILTER (preco_medio_revenda IS NULL) AS only_raw,
    count(*) FILTER (raw_price IS NULL) AS only_staged,
    count(*) FILTER (raw_price = preco_medio_revenda) AS same_price,
    count(*) FILTER (raw_price <> preco_medio_revenda) AS other_price
FROM raw_keys FULL JOIN staged_prices USING (data_inicial, estado, area_id, produto)
GROUP BY 1
