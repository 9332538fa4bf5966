-- Contradictions between columns per state and year.
SELECT estado, year(data_inicial) AS ano, count(*) AS n_rows,
    count(*) FILTER (dayname(data_inicial) <> 'Sunday') AS n_not_sunday,
    count(*) FILTER (data_final IS DISTINCT FROM data_inicial + 6) AS n_bad_end,
    count(*) FILTER ((staged_prices.regiao = fuel_states.regiao) IS NOT TRUE) AS n_bad_region,
    count(*) FILTER ((num_postos > 0) IS NOT TRUE) AS n_no_stations,
    count(*) FILTER (margem_media_revenda < 0) AS n_negative_margin,
    count(*) FILTER (
        abs(round(preco_medio_revenda - preco_medio_distribuicao - margem_media_revenda, 6)) > 0.01)
        AS n_margin_mismatch
FROM staged_prices LEFT JOIN fuel_states USING (estado)
GROUP BY ALL
