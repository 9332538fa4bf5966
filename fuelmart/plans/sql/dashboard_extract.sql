-- Every staged row with the calendar attributes of its week start.
SELECT *, year(data_inicial) AS ano, month(data_inicial) AS mes,
    strftime(data_inicial, '%U')::BIGINT AS semana, quarter(data_inicial) AS trimestre,
    dayname(data_inicial) AS dia_semana
FROM staged_prices
