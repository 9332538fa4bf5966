-- Control totals of staging per week.
SELECT data_inicial, count(*) AS n_rows, count(DISTINCT estado) AS n_states,
    count(DISTINCT produto) AS n_products, sum(num_postos)::BIGINT AS total_stations,
    sum(margem_media_revenda) AS total_margin, avg(preco_medio_revenda) AS mean_price
FROM staged_prices
GROUP BY data_inicial
