-- Each key's winning raw row and the number of rows that had the key.
SELECT *, count(*) OVER (PARTITION BY data_inicial::DATE, estado, area_id, produto) AS n_versions
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY data_inicial::DATE, estado, area_id, produto
    ORDER BY data_inicial DESC, issue_date DESC, row_id DESC) = 1
