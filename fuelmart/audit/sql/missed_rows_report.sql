-- Valid delivered rows of staged weeks that staging lacks or prices differently.
WITH winners AS (
    SELECT * FROM price_feed
    WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
        AND estado IN (SELECT estado FROM fuel_states) AND unidade_medida = 'R$/l'
        AND preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan'
        AND data_inicial::DATE > DATE '2012-12-29'
        AND data_inicial::DATE <= (SELECT max(data_inicial) FROM staged_prices)
    QUALIFY row_number() OVER (PARTITION BY data_inicial::DATE, estado, area_id, produto
        ORDER BY data_inicial DESC, issue_date DESC, row_id DESC) = 1
), delivered AS (
    SELECT * REPLACE (data_inicial::DATE AS data_inicial) FROM winners
)
SELECT data_inicial, estado, area_id, produto,
    if(staged_prices.preco_medio_revenda IS NULL, 'late', 'corrected') AS missed_kind, issue_date,
    delivered.preco_medio_revenda AS feed_price, staged_prices.preco_medio_revenda AS staged_price,
    issue_date - data_inicial AS days_old
FROM delivered LEFT JOIN staged_prices USING (data_inicial, estado, area_id, produto)
WHERE feed_price IS DISTINCT FROM staged_price
