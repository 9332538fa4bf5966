-- The delivered rows of weeks after the mark.
SELECT * FROM price_feed
WHERE data_inicial::DATE > (
    SELECT coalesce(max(ultima_data_carregada), DATE '2012-12-29') FROM load_control)
