SELECT table_name, column_name,
       regexp_replace(regexp_replace(regexp_replace(k, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
           AS shape,
       count(*) AS row_count, min(k) AS example
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS k FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', 'cid', cid FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
)
GROUP BY ALL
