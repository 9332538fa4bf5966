-- Each text column's values by first appearance; of more than 30, five from either end.
WITH cells AS (
    SELECT issue_date, row_id, column_name, cell_value
    FROM price_feed UNPIVOT (cell_value FOR column_name IN (
        regiao, estado, produto, unidade_medida, preco_medio_distribuicao, margem_media_revenda,
        observacao))
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY min((issue_date, row_id))) AS seen_order,
    cell_value, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM cells
GROUP BY column_name, cell_value
QUALIFY n_distinct <= 30 OR seen_order <= 5 OR seen_order > n_distinct - 5
