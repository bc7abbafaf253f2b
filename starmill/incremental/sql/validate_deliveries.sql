WITH judged AS (
    SELECT 'crm_cust_delta' AS table_name, delivered_at, cst_id IS NULL AS keyless,
           greatest(length(cst_key), length(cst_firstname), length(cst_lastname), length(cst_marital_status),
                    length(cst_gndr), 0) > 50 AS wide,
           min(delivered_at) OVER (PARTITION BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status,
                                                cst_gndr, cst_create_date) AS first_sent
    FROM crm_cust_delta
    UNION ALL
    SELECT 'crm_prd_delta', delivered_at, prd_id IS NULL,
           greatest(length(prd_key), length(prd_nm), length(prd_line), 0) > 50,
           min(delivered_at) OVER (PARTITION BY prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt)
    FROM crm_prd_delta
    UNION ALL
    SELECT 'crm_sales_delta', delivered_at, sls_ord_num IS NULL OR sls_prd_key IS NULL,
           greatest(length(sls_ord_num), length(sls_prd_key), 0) > 50,
           min(delivered_at) OVER (PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                                                sls_due_dt, sls_sales, sls_quantity, sls_price)
    FROM crm_sales_delta
)
SELECT table_name, delivered_at, count(*) AS rows_received, count(*) FILTER (keyless) AS rows_keyless,
       count(*) FILTER (wide AND NOT keyless) AS rows_too_long, count(*) FILTER (NOT (wide OR keyless)) AS rows_accepted,
       count(*) FILTER (NOT (wide OR keyless) AND first_sent < delivered_at) AS rows_resent
FROM judged GROUP BY table_name, delivered_at
