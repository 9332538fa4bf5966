-- The fact after running the issues one by one, each from the mark that the last one left.
WITH RECURSIVE fuels AS (
    SELECT * REPLACE (nullif(regiao, '-') AS regiao),
        coalesce(estado IN (SELECT estado FROM fuel_states) AND unidade_medida = 'R$/l'
            AND preco_medio_revenda > 0 AND preco_medio_revenda::TEXT <> 'nan', false) AS passes
    FROM price_feed
    WHERE produto IN (SELECT produto FROM fuel_products WHERE station_fuel)
), issues AS (
    SELECT issue_date, row_number() OVER (ORDER BY issue_date) AS n FROM price_feed GROUP BY 1
), marks (n, mark) AS (
    SELECT 1::BIGINT, (
        SELECT coalesce(max(ultima_data_carregada), DATE '2012-12-29') FROM load_control)
    UNION ALL
    SELECT n + 1, (
        SELECT CASE WHEN bool_and(passes) THEN max(data_inicial::DATE) ELSE mark END
        FROM fuels WHERE fuels.issue_date = issues.issue_date AND data_inicial::DATE > mark)
    FROM marks JOIN issues USING (n)
), runs AS (
    SELECT issue_date, earlier.mark AS mark_before, later.mark AS mark_after
    FROM issues JOIN marks AS earlier USING (n) JOIN marks AS later ON later.n = issues.n + 1
), loaded AS (
    SELECT fuels.* FROM fuels JOIN runs USING (issue_date)
    WHERE mark_after > mark_before AND data_inicial::DATE > mark_before
), winners AS (
    SELECT * FROM (FROM raw_prices UNION ALL BY NAME FROM loaded)
    WHERE EXISTS (FROM loaded)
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
