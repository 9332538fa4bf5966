-- The batch that ends up in each dated folder.
SELECT max(data_inicial::DATE)::VARCHAR AS batch_date, issue_date, count(*) AS n_rows,
    min(data_inicial::DATE) AS first_week,
    count(*) - count(nullif(preco_medio_distribuicao, '-')) AS n_null_wholesale
FROM price_feed
WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
    AND data_inicial::DATE > DATE '2012-12-29'
GROUP BY issue_date
QUALIFY issue_date = max(issue_date) OVER (PARTITION BY batch_date)
