SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER line THEN 'updated' ELSE 'inserted' END AS action
FROM (
    SELECT COLUMNS('^sls_'), true AS is_stored FROM silver_crm_sales_details
    UNION ALL
    SELECT *, false FROM latest_delivered_lines
)
WINDOW line AS (PARTITION BY upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' ')))
QUALIFY NOT is_stored OR bool_and(is_stored) OVER line
