-- Delivered rows per product and unit, numbered in sort order.
SELECT produto, unidade_medida, count(*) AS n_rows,
    row_number() OVER (ORDER BY produto, unidade_medida) AS sort_position
FROM price_feed
WHERE produto IS NOT NULL AND unidade_medida IS NOT NULL
GROUP BY produto, unidade_medida
