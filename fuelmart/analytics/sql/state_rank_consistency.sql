-- Each state's weekly price ranks, summarised per product.
WITH ranks AS (
    SELECT produto, estado, rank() OVER (
        PARTITION BY produto, data_inicial ORDER BY round(avg(preco_medio_revenda), 9) DESC
    ) AS place
    FROM staged_prices
    GROUP BY produto, estado, data_inicial
)
SELECT produto, estado, count(*) AS n_weeks, count(*) FILTER (place = 1) AS weeks_dearest,
    count(*) FILTER (place <= 3) AS weeks_top_three, avg(place) AS mean_rank
FROM ranks
GROUP BY ALL
