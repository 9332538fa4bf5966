-- Raw by issue after every wholly valid batch of new weeks has been appended.
WITH appended AS (
    SELECT * REPLACE (nullif(observacao, '-') AS observacao)
    FROM price_feed
    WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
        AND data_inicial::DATE > (
            SELECT coalesce(max(ultima_data_carregada), DATE '2012-12-29') FROM load_control)
    QUALIFY bool_and(coalesce(
        estado IN (SELECT estado FROM fuel_states) AND unidade_medida = 'R$/l'
        AND preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan', false))
        OVER (PARTITION BY issue_date)
)
SELECT issue_date, count(*) AS n_rows, count(DISTINCT row_id) AS n_row_ids,
    count(observacao) AS n_notes,
    min(data_inicial::DATE) AS first_week, max(data_inicial::DATE) AS last_week
FROM (FROM raw_prices UNION ALL FROM appended)
GROUP BY issue_date
