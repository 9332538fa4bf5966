-- Weeks in which a product moved the same way by more than 1% in every region.
WITH changes AS (
    SELECT produto, data_inicial,
        round(geomean(later.preco_medio_revenda / earlier.preco_medio_revenda) - 1, 9) AS change
    FROM staged_prices AS later
    JOIN (SELECT * REPLACE (data_inicial + 7 AS data_inicial) FROM staged_prices) AS earlier
        USING (data_inicial, estado, area_id, produto)
    JOIN fuel_states USING (estado)
    WHERE later.preco_medio_revenda > 0 AND earlier.preco_medio_revenda > 0
    GROUP BY produto, data_inicial, fuel_states.regiao
)
SELECT produto, data_inicial, if(min(change) > 0, 'rise', 'fall') AS direction,
    min(change) AS min_change, max(change) AS max_change
FROM changes
GROUP BY produto, data_inicial
HAVING count(*) = (SELECT count(DISTINCT regiao) FROM fuel_states)
    AND (min_change > 0.01 OR max_change < -0.01)
