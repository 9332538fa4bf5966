-- Monthly prices per product and region.
SELECT produto, regiao, year(data_inicial) AS ano, month(data_inicial) AS mes,
    quarter(data_inicial) AS trimestre, count(*) AS n_rows, avg(preco_medio_revenda) AS mean_price,
    weighted_avg(preco_medio_revenda, if(num_postos > 0, num_postos, NULL)) AS weighted_price
FROM staged_prices
WHERE regiao IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
