SELECT * EXCLUDE (raw_cost, raw_end), TIMESTAMP '2026-01-01' AS dwh_create_date
FROM product_records
