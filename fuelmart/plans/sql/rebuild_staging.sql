-- Every raw row in staging's types.
SELECT data_inicial::DATE AS data_inicial, data_final::DATE AS data_final, regiao, estado,
    area_id, produto, num_postos, upper(unidade_medida) AS unidade_medida, preco_medio_revenda,
    TRY_CAST(regexp_extract(COLUMNS('preco_medio_distribuicao|margem_media_revenda'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 9))
FROM raw_prices
