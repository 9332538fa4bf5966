-- Ethanol's price over petrol's in the same area and week, per state and month.
WITH pairs AS (
    SELECT estado, data_inicial, ethanol.preco_medio_revenda / petrol.preco_medio_revenda AS ratio
    FROM staged_prices AS ethanol JOIN staged_prices AS petrol USING (data_inicial, estado, area_id)
    WHERE ethanol.produto = 'ETANOL HIDRATADO' AND petrol.produto = 'GASOLINA COMUM'
        AND ethanol.preco_medio_revenda > 0 AND petrol.preco_medio_revenda > 0
)
SELECT estado, year(data_inicial) AS ano, month(data_inicial) AS mes, count(*) AS n_pairs,
    avg(ratio) AS mean_ratio, count(*) FILTER (round(ratio, 9) <= 0.7) AS n_ethanol_better
FROM pairs
GROUP BY ALL
