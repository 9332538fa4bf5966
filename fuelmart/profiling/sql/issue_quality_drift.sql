-- Missing share and unseen values per issue and text column.
WITH cells AS (
    SELECT issue_date, row_id, column_name, cell_value
    FROM price_feed UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (
        regiao, estado, produto, unidade_medida, preco_medio_distribuicao, margem_media_revenda,
        observacao))
), shares AS (
    SELECT issue_date, column_name, count(*) AS n_rows,
        avg((coalesce(cell_value, '') IN (
            '-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', ''))::INT) AS missing_share,
        count(DISTINCT cell_value) FILTER (issue_date = debut) AS n_new_values
    FROM (SELECT *, min(issue_date) OVER (PARTITION BY column_name, cell_value) AS debut FROM cells)
    GROUP BY issue_date, column_name
)
SELECT issue_date, column_name, n_rows, missing_share,
    lag(missing_share) OVER (PARTITION BY column_name ORDER BY issue_date) AS previous_share,
    n_new_values
FROM shares
