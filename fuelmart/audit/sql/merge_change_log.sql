-- The keys that merging raw into staging would insert or change.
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
SELECT data_inicial, estado, area_id, produto,
    if(old.preco_medio_revenda IS NULL, 'insert', 'update') AS merge_action,
    if(merge_action = 'insert', NULL, concat_ws('|',
        if(new.data_final IS DISTINCT FROM old.data_final, 'data_final', NULL),
        if(new.regiao IS DISTINCT FROM old.regiao, 'regiao', NULL),
        if(new.num_postos IS DISTINCT FROM old.num_postos, 'num_postos', NULL),
        if(new.unidade_medida IS DISTINCT FROM old.unidade_medida, 'unidade_medida', NULL),
        if(new.preco_medio_revenda IS DISTINCT FROM old.preco_medio_revenda,
            'preco_medio_revenda', NULL),
        if(new.preco_medio_distribuicao IS DISTINCT FROM old.preco_medio_distribuicao,
            'preco_medio_distribuicao', NULL),
        if(new.margem_media_revenda IS DISTINCT FROM old.margem_media_revenda,
            'margem_media_revenda', NULL))) AS changed_columns,
    old.preco_medio_revenda AS old_price, new.preco_medio_revenda AS new_price
FROM typed AS new LEFT JOIN staged_prices AS old USING (data_inicial, estado, area_id, produto)
WHERE changed_columns IS DISTINCT FROM ''
