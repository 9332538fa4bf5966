-- The size of each layer and the kind of each of its columns.
WITH sizes (table_name, n_rows) AS (
    SELECT 'price_feed', count(*) FROM price_feed
    UNION ALL SELECT 'raw_prices', count(*) FROM raw_prices
    UNION ALL SELECT 'staged_prices', count(*) FROM staged_prices
)
SELECT table_name, column_name, ordinal_position::BIGINT AS column_position,
    CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'BIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float' ELSE lower(split_part(data_type, '(', 1)) END AS column_kind,
    n_rows, count(*) OVER (PARTITION BY table_name) AS n_columns
FROM information_schema.columns JOIN sizes USING (table_name)
