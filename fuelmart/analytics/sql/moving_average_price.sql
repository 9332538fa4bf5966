-- Each row's four-week mean and 52-week range.
SELECT data_inicial, estado, area_id, produto, count(*) OVER four_weeks AS n_4w,
    avg(preco_medio_revenda) OVER four_weeks AS mean_4w,
    min(preco_medio_revenda) OVER one_year AS low_52w,
    max(preco_medio_revenda) OVER one_year AS high_52w
FROM staged_prices
WINDOW four_weeks AS (PARTITION BY estado, area_id, produto ORDER BY data_inicial
        RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW),
    one_year AS (PARTITION BY estado, area_id, produto ORDER BY data_inicial
        RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW)
