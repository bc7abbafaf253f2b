SELECT 1 AS step, 'crm_cust_info' AS table_name, count(*) AS rows_read, count(DISTINCT cst_id) AS rows_loaded
FROM crm_cust_info
UNION ALL SELECT 2, 'crm_prd_info', count(*), count(*) FROM crm_prd_info
UNION ALL SELECT 3, 'crm_sales_details', count(*), count(*) FROM crm_sales_details
UNION ALL SELECT 4, 'erp_cust_az12', count(*), count(*) FROM erp_cust_az12
UNION ALL SELECT 5, 'erp_loc_a101', count(*), count(*) FROM erp_loc_a101
UNION ALL SELECT 6, 'erp_px_cat_g1v2', count(*), count(*) FROM erp_px_cat_g1v2
