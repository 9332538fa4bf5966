-- Each issue's size, and the dates and products of its station fuels.
SELECT issue_date, count(*) AS n_delivered, count(*) FILTER (station_fuel) AS n_cleaned,
    min(data_inicial) FILTER (station_fuel) AS first_start,
    max(data_inicial) FILTER (station_fuel) AS last_start,
    max(data_final) FILTER (station_fuel) AS last_end,
    string_agg(DISTINCT produto, '|' ORDER BY produto) FILTER (station_fuel) AS products
FROM price_feed LEFT JOIN fuel_products USING (produto)
GROUP BY issue_date
