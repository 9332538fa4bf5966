-- Weekly means of the North and the South, and their difference.
SELECT produto, data_inicial, avg(preco_medio_revenda) FILTER (regiao = 'NORTE') AS north_price,
    avg(preco_medio_revenda) FILTER (regiao = 'SUL') AS south_price,
    round(north_price - south_price, 9) AS price_gap
FROM staged_prices
WHERE regiao IN ('NORTE', 'SUL')
GROUP BY produto, data_inicial
