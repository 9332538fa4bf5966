-- The fact after every wholly valid issue has been loaded from the first week on.
WITH fuels AS (
    SELECT * REPLACE (nullif(regiao, '-') AS regiao),
        coalesce(estado IN (SELECT estado FROM fuel_states) AND unidade_medida = 'R$/l'
            AND preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan', false) AS passes
    FROM price_feed
    WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
), loaded AS (
    SELECT * FROM fuels WHERE data_inicial::DATE > DATE '2012-12-29'
    QUALIFY bool_and(passes) OVER (PARTITION BY issue_date)
), winners AS (
    SELECT * FROM (FROM raw_prices UNION ALL BY NAME FROM loaded)
    QUALIFY row_number() OVER (PARTITION BY data_inicial::DATE, estado, area_id, produto
        ORDER BY data_inicial DESC, issue_date DESC, row_id DESC, passes NULLS LAST) = 1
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
