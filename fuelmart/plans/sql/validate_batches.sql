-- The failures of the gate per issue, rule and offending value.
WITH failures (issue_date, column_name, rule_name, failure_case) AS (
    SELECT issue_date, 'data_inicial', 'not_null', NULL FROM price_feed WHERE data_inicial IS NULL
    UNION ALL
    SELECT issue_date, 'estado', if(estado IS NULL, 'not_null', 'in_set'), estado
    FROM price_feed ANTI JOIN fuel_states USING (estado)
    UNION ALL
    SELECT issue_date, 'produto', if(produto IS NULL, 'not_null', 'in_set'), produto
    FROM price_feed ANTI JOIN (FROM fuel_products WHERE station_fuel) USING (produto)
    UNION ALL
    SELECT issue_date, 'unidade_medida', if(unidade_medida IS NULL, 'not_null', 'in_set'),
        unidade_medida
    FROM price_feed WHERE unidade_medida IS DISTINCT FROM 'R$/l'
    UNION ALL
    SELECT issue_date, 'preco_medio_revenda', 'not_null', NULL
    FROM price_feed WHERE preco_medio_revenda IS NULL OR preco_medio_revenda::TEXT = 'nan'
    UNION ALL
    SELECT issue_date, 'preco_medio_revenda', 'greater_than', printf('%.3f', preco_medio_revenda)
    FROM price_feed WHERE preco_medio_revenda <= 0
)
SELECT *, count(*) AS n_rows FROM failures GROUP BY ALL
