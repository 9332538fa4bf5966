-- What each issue brings, and the table sizes after it.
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
), arrivals AS (
    SELECT min(issue_date) AS first_issue
    FROM (
        SELECT data_inicial::DATE AS week, estado, area_id, produto, issue_date FROM loaded
        UNION ALL
        SELECT data_inicial::DATE, estado, area_id, produto, DATE '-infinity' FROM raw_prices
        UNION ALL
        SELECT data_inicial, estado, area_id, produto, DATE '-infinity' FROM staged_prices)
    GROUP BY week, estado, area_id, produto
)
SELECT issue_date, mark_before,
    (SELECT count(*) FROM price_feed AS f
        WHERE f.issue_date = runs.issue_date AND data_inicial::DATE > mark_before) AS n_extracted,
    n_cleaned, n_failing,
    CASE WHEN n_cleaned = 0 THEN 'skipped' WHEN n_failing > 0 THEN 'rejected' ELSE 'loaded' END
        AS outcome,
    mark_after,
    (SELECT count(*) FROM raw_prices)
        + (SELECT count(*) FROM loaded WHERE loaded.issue_date <= runs.issue_date) AS raw_rows,
    CASE WHEN mark_after > mark_before
        THEN (SELECT count(*) FROM arrivals WHERE first_issue <= runs.issue_date) END AS fact_rows
FROM runs, LATERAL (
    SELECT count(*) AS n_cleaned, count(*) FILTER (NOT passes) AS n_failing
    FROM fuels WHERE fuels.issue_date = runs.issue_date AND data_inicial::DATE > mark_before)
