-- Cleansed order lines with the list of row checks that each fails.
SELECT * EXCLUDE (dwh_create_date),
       list_distinct([if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'sales_date_order', NULL),
                      if(sls_ord_num || sls_prd_key || sls_cust_id IS NULL, 'sales_required_keys', NULL),
                      if(sls_quantity > 100000 OR sls_price > 1000000, 'sales_outliers', NULL)]) AS failed
FROM silver_crm_sales_details
