-- The file contents that arrived more than once.
SELECT sha256(file_bytes) AS sha256, count(*) AS n_files,
    first(workbook_id ORDER BY received_at, workbook_id) AS first_workbook_id,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM price_workbooks
GROUP BY file_bytes
HAVING count(*) > 1
