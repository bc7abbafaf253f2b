SELECT *
FROM sales_by_business_key
ANTI JOIN (
    SELECT 'customer' AS dimension, cst_id::VARCHAR AS business_key FROM crm_cust_info
    UNION ALL
    SELECT 'product', upper(rtrim(prd_key, ' ')) FROM silver_crm_prd_info WHERE prd_end_dt IS NULL
) USING (dimension, business_key)
