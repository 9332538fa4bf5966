-- The first five delivered rows with dashes nulled.
SELECT row_number() OVER (ORDER BY issue_date, row_id) AS row_position, * REPLACE (
    nullif(regiao, '-') AS regiao, nullif(estado, '-') AS estado,
    nullif(produto, '-') AS produto, nullif(unidade_medida, '-') AS unidade_medida,
    nullif(preco_medio_distribuicao, '-') AS preco_medio_distribuicao,
    nullif(margem_media_revenda, '-') AS margem_media_revenda,
    nullif(observacao, '-') AS observacao)
FROM price_feed
QUALIFY row_position <= 5
