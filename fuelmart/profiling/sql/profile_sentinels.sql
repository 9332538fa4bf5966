-- Disguised nulls per text column, with the first three seen.
WITH cells AS (
    SELECT issue_date, row_id, column_name, cell_value
    FROM price_feed UNPIVOT (cell_value FOR column_name IN (
        regiao, estado, produto, unidade_medida, preco_medio_distribuicao, margem_media_revenda,
        observacao))
), tokens AS (
    SELECT column_name, cell_value, count(*) AS n,
        row_number() OVER (PARTITION BY column_name ORDER BY min((issue_date, row_id))) AS place
    FROM cells
    WHERE cell_value IN ('-', '--', 'N/A', 'n/a', 'NA', 'null', 'NULL', ' ', '')
    GROUP BY column_name, cell_value
)
SELECT column_name, sum(n)::BIGINT AS n_hits, max(cell_value) FILTER (place = 1) AS example_1,
    max(cell_value) FILTER (place = 2) AS example_2, max(cell_value) FILTER (place = 3) AS example_3
FROM tokens
GROUP BY column_name
