-- Monthly means over every single day that a row covers.
WITH days AS (
    SELECT estado, produto, preco_medio_revenda, unnest(generate_series(data_inicial,
        if(data_final >= data_inicial, data_final, data_inicial + 6), INTERVAL 1 DAY)) AS covered
    FROM staged_prices
)
SELECT estado, produto, year(covered) AS ano, month(covered) AS mes, count(*) AS covered_days,
    avg(preco_medio_revenda) AS mean_price
FROM days
GROUP BY ALL
