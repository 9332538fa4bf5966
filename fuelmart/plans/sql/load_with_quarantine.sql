-- The new station-fuel rows that fail the gate, with their failing columns.
WITH batch AS (
    SELECT * REPLACE (
        nullif(regiao, '-') AS regiao, nullif(estado, '-') AS estado,
        nullif(produto, '-') AS produto, nullif(unidade_medida, '-') AS unidade_medida,
        nullif(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
        nullif(margem_media_revenda, '-') AS margem_media_revenda,
        nullif(observacao, '-') AS observacao)
    FROM price_feed
    WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
        AND data_inicial::DATE > (
            SELECT coalesce(max(ultima_data_carregada), DATE '2012-12-29') FROM load_control)
)
SELECT *, concat_ws('|',
    if(estado IN (SELECT estado FROM fuel_states), NULL, 'estado'),
    if(preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan',
        NULL, 'preco_medio_revenda'),
    if(unidade_medida = 'R$/l', NULL, 'unidade_medida')) AS failed_columns
FROM batch
WHERE failed_columns <> ''
