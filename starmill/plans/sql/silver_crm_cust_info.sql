SELECT * EXCLUDE (delivered_at, raw_rank), TIMESTAMP '2026-01-01' AS dwh_create_date
FROM customer_records
WHERE cst_id IS NOT NULL AND delivered_at IS NULL
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, raw_rank) = 1
