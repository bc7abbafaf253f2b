SELECT * EXCLUDE (delivered_at, raw_rank),
       if(delivered_at IS NULL, TIMESTAMP '2025-12-01', TIMESTAMP '2026-01-01') AS dwh_create_date
FROM customer_records
WHERE cst_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cst_id, delivered_at IS NULL
                           ORDER BY cst_create_date DESC NULLS LAST, raw_rank) = 1
