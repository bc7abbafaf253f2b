SELECT unnest(list_distinct([if(prd_nm LIKE ' %' OR prd_nm LIKE '% ', 'product_name_spaces', NULL),
                             if(prd_cost >= 0, NULL, 'product_cost'),
                             if(prd_start_dt > prd_end_dt, 'product_date_range', NULL)])) AS check_name,
       * EXCLUDE (dwh_create_date)
FROM silver_crm_prd_info
