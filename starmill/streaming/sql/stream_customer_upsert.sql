SELECT * EXCLUDE (raw_rank)
FROM customer_records
WHERE cst_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, delivered_at DESC NULLS LAST, raw_rank) = 1
