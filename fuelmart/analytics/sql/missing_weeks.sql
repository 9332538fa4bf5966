-- Neighbouring rows of a series that are more than a week apart.
SELECT estado, area_id, produto, data_inicial AS last_seen,
    lead(data_inicial) OVER series AS next_seen,
    len(range(7, next_seen - last_seen, 7)) AS n_missing
FROM staged_prices
WINDOW series AS (PARTITION BY estado, area_id, produto ORDER BY data_inicial)
QUALIFY next_seen - last_seen > 7
