-- Each year's mean weekly gap between North and South, against the mean before 2022.
WITH gaps AS (
    SELECT produto, year(data_inicial) AS ano,
        round(avg(preco_medio_revenda) FILTER (regiao = 'NORTE')
            - avg(preco_medio_revenda) FILTER (regiao = 'SUL'), 9) AS gap
    FROM staged_prices
    GROUP BY produto, data_inicial
), earlier AS (
    SELECT produto, avg(gap) AS gap_before FROM gaps WHERE ano < 2022 GROUP BY produto
)
SELECT produto, ano, count(*) AS n_weeks, avg(gap) AS mean_gap, gap_before,
    round(mean_gap - gap_before, 9) AS widening
FROM gaps LEFT JOIN earlier USING (produto)
WHERE gap IS NOT NULL
GROUP BY produto, ano, gap_before
