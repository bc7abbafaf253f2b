SELECT COLUMNS('^sls_'), TIMESTAMP '2026-01-01' AS dwh_create_date
FROM sales_records
WHERE delivered_at IS NULL
