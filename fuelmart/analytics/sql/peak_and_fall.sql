-- Each region's peak and its deepest fall from an earlier high.
WITH weeks AS (
    SELECT produto, regiao, data_inicial AS week, round(avg(preco_medio_revenda), 9) AS price,
        max(price) OVER (PARTITION BY produto, regiao ORDER BY data_inicial) AS high
    FROM staged_prices
    WHERE regiao IS NOT NULL
    GROUP BY produto, regiao, data_inicial
), falls AS (
    SELECT *, round(high - price, 9) AS fall,
        min(week) OVER (PARTITION BY produto, regiao, high) AS high_week
    FROM weeks
)
SELECT produto, regiao, first(week ORDER BY price DESC, week) AS peak_week,
    max(price) AS peak_price, max(fall) AS deepest_fall,
    first(high_week ORDER BY fall DESC, week) FILTER (fall > 0) AS fall_from,
    first(week ORDER BY fall DESC, week) FILTER (fall > 0) AS fall_to
FROM falls
GROUP BY produto, regiao
