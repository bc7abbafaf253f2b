WITH daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM customer_records
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY delivered_at DESC NULLS LAST, raw_rank) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id AS customer_id, (row_number() OVER timeline)::INTEGER AS version_no, cst_key AS customer_number,
       cst_firstname AS first_name, cst_lastname AS last_name, cst_marital_status AS marital_status, cst_gndr AS gender,
       cst_create_date AS valid_from, lead(cst_create_date) OVER timeline - 1 AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY cst_id ORDER BY cst_create_date)
