-- The delivered station-fuel rows with dashes nulled.
SELECT * REPLACE (
    nullif(regiao, '-') AS regiao, nullif(estado, '-') AS estado,
    nullif(produto, '-') AS produto, nullif(unidade_medida, '-') AS unidade_medida,
    nullif(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
    nullif(margem_media_revenda, '-') AS margem_media_revenda,
    nullif(observacao, '-') AS observacao)
FROM price_feed
WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
