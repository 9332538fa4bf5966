-- Staging after each key's winning raw row has been merged into it.
WITH winners AS (
    SELECT * FROM raw_prices
    QUALIFY row_number() OVER (PARTITION BY data_inicial::DATE, estado, area_id, produto
        ORDER BY data_inicial DESC, issue_date DESC, row_id DESC) = 1
), typed AS (
    SELECT data_inicial::DATE AS data_inicial, data_final::DATE AS data_final, regiao, estado,
        area_id, produto, num_postos, upper(unidade_medida) AS unidade_medida, preco_medio_revenda,
        TRY_CAST(regexp_extract(COLUMNS('preco_medio_distribuicao|margem_media_revenda'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 9))
    FROM winners
)
SELECT * FROM typed
UNION ALL
SELECT * FROM staged_prices ANTI JOIN typed USING (data_inicial, estado, area_id, produto)
