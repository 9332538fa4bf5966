-- Totals per product at three levels of place and four of period.
WITH placed AS (
    SELECT *, unnest(['state', 'region', 'country']) AS place_level,
        unnest([estado, coalesce(regiao, 'UNKNOWN'), 'ALL']) AS place
    FROM staged_prices
), dated AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_level,
        unnest([strftime(data_inicial, '%Y-%m'),
            strftime(data_inicial, '%Y-Q') || quarter(data_inicial),
            strftime(data_inicial, '%Y'), 'ALL']) AS period_label
    FROM placed
)
SELECT produto, place_level, place, period_level, period_label, count(*) AS n_rows,
    count(DISTINCT area_id) AS n_areas, avg(preco_medio_revenda) AS mean_price,
    min(preco_medio_revenda) AS min_price, max(preco_medio_revenda) AS max_price
FROM dated
GROUP BY ALL
