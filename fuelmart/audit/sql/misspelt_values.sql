-- Refused values that equal an allowed one but for case, accents and punctuation.
WITH allowed (column_name, allowed_value) AS (
    SELECT 'estado', estado FROM fuel_states
    UNION ALL SELECT 'produto', produto FROM fuel_products WHERE station_fuel
    UNION ALL SELECT 'unidade_medida', 'R$/l'
), cells AS (
    SELECT column_name, cell_value, count(*) AS n_rows, min(issue_date) AS first_issue
    FROM price_feed UNPIVOT (cell_value FOR column_name IN (estado, produto, unidade_medida))
    GROUP BY column_name, cell_value
)
SELECT * FROM cells JOIN allowed USING (column_name)
WHERE cell_value <> allowed_value
    AND regexp_replace(upper(strip_accents(cell_value)), '[^\pL\pN]', '', 'g')
        = regexp_replace(upper(allowed_value), '[^\pL\pN]', '', 'g')
