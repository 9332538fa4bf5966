-- One row per day, over a span that covers staging.
WITH days AS (
    SELECT unnest(generate_series(
        least(min(data_inicial), DATE '2012-12-30'),
        greatest(max(data_inicial), DATE '2026-12-31'), INTERVAL 1 DAY))::DATE AS data
    FROM staged_prices
)
SELECT data, year(data) AS ano, month(data) AS mes, strftime(data, '%U')::BIGINT AS semana,
    quarter(data) AS trimestre, dayname(data) AS dia_semana
FROM days
