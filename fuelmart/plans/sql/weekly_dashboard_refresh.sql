-- The quarterly totals of the fact as it stands after each issue.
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
    SELECT issues.issue_date, data_inicial::DATE AS data_inicial, estado, area_id, produto,
        preco_medio_revenda
    FROM issues JOIN (FROM raw_prices UNION ALL BY NAME FROM loaded) AS raw
        ON passes IS NULL OR raw.issue_date <= issues.issue_date
    WHERE issues.issue_date >= (SELECT min(issue_date) FROM loaded)
    QUALIFY row_number() OVER (
        PARTITION BY issues.issue_date, raw.data_inicial::DATE, estado, area_id, produto
        ORDER BY raw.data_inicial DESC, raw.issue_date DESC, row_id DESC, passes NULLS LAST) = 1
), imports AS (
    FROM winners
    UNION ALL BY NAME
    FROM (FROM issues, staged_prices)
        ANTI JOIN winners USING (issue_date, data_inicial, estado, area_id, produto)
)
SELECT issue_date, produto, year(data_inicial) AS ano, quarter(data_inicial) AS trimestre,
    count(*) AS n_rows, max(data_inicial) AS latest_week, avg(preco_medio_revenda) AS mean_price
FROM imports
GROUP BY ALL
