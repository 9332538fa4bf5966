-- Invalid and old rows per issue, each distinct row counted once.
SELECT issue_date, count(*) AS n_rows, count(*) FILTER (fuel) AS n_fuel_rows,
    count(*) FILTER (fuel AND data_inicial IS NULL) AS n_no_date,
    count(*) FILTER (fuel AND (estado IN (SELECT estado FROM fuel_states)) IS NOT TRUE)
        AS n_bad_state,
    count(*) FILTER (fuel AND unidade_medida IS DISTINCT FROM 'R$/l') AS n_bad_unit,
    count(*) FILTER (
        fuel AND (preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan') IS NOT TRUE)
        AS n_bad_price,
    count(*) FILTER (fuel AND issue_date - data_inicial::DATE > 14) AS n_old
FROM (
    SELECT DISTINCT *, produto IN (SELECT produto FROM fuel_products WHERE station_fuel) AS fuel
    FROM price_feed)
GROUP BY issue_date
