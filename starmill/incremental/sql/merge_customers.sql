WITH candidates AS (
    SELECT * EXCLUDE (delivered_at, raw_rank)
    FROM customer_records
    WHERE cst_id IS NOT NULL AND delivered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id
                               ORDER BY cst_create_date DESC NULLS LAST, delivered_at DESC, raw_rank) = 1
), accepted AS (
    SELECT c.*, if(s.cst_id IS NULL, 'inserted', 'updated') AS action
    FROM candidates c
    LEFT JOIN silver_crm_cust_info s ON s.cst_id = c.cst_id
    WHERE s.cst_create_date IS NULL OR c.cst_create_date >= s.cst_create_date
)
SELECT * FROM accepted
UNION ALL
SELECT * EXCLUDE (dwh_create_date), 'kept' FROM silver_crm_cust_info ANTI JOIN accepted USING (cst_id)
