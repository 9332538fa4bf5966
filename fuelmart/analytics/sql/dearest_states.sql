-- States ranked by their mean price of regular petrol.
SELECT estado,
    row_number() OVER (ORDER BY round(avg(preco_medio_revenda), 9) DESC, estado) AS price_rank,
    avg(preco_medio_revenda) AS mean_price, count(*) AS n_rows,
    count(DISTINCT data_inicial) AS n_weeks
FROM staged_prices
WHERE produto = 'GASOLINA COMUM'
GROUP BY estado
