-- Count, mean, spread, range and exact quartiles of each measure.
WITH names (column_name) AS (
    VALUES ('num_postos'), ('preco_medio_revenda'), ('desvio_padrao_revenda')
), cells AS (
    SELECT column_name, cell
    FROM (UNPIVOT price_feed ON num_postos::DOUBLE, preco_medio_revenda, desvio_padrao_revenda
        INTO NAME column_name VALUE cell)
    WHERE cell::TEXT <> 'nan'
)
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean_value,
    stddev_samp(cell) AS std_value, min(cell) AS min_value, quantile_cont(cell, 0.25) AS q25,
    quantile_cont(cell, 0.5) AS q50, quantile_cont(cell, 0.75) AS q75, max(cell) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
