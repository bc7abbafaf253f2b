WITH arrivals AS (
    SELECT cst_id, min(delivered_at) AS known_at FROM crm_cust_delta GROUP BY cst_id
)
SELECT sls_cust_id AS customer_id, min(delivered_at) AS inferred_at, count(*) AS early_lines, known_at AS resolved_at,
       m.cst_key AS customer_number, m.cst_lastname AS last_name
FROM crm_sales_delta
ANTI JOIN crm_cust_info c ON c.cst_id = sls_cust_id
LEFT JOIN arrivals a ON a.cst_id = sls_cust_id
LEFT JOIN merge_customers m ON m.cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL AND (known_at IS NULL OR delivered_at < known_at)
GROUP BY ALL
