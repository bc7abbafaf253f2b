WITH findings AS (
    SELECT check_name FROM dq_product_rows
    UNION ALL SELECT check_name FROM dq_sales_rows
    UNION ALL SELECT check_name FROM dq_demographic_rows
    UNION ALL SELECT check_name FROM dq_location_rows
    UNION ALL SELECT check_name FROM dq_value_lists
    UNION ALL SELECT 'product_primary_key' FROM dq_product_primary_key
    UNION ALL SELECT 'sales_due_date' FROM dq_sales_due_date
    UNION ALL SELECT 'sales_reconciliation' FROM dq_sales_reconciliation
    UNION ALL SELECT 'sales_duplicate_lines' FROM dq_sales_duplicate_lines
    UNION ALL SELECT 'customer_id_duplicates' FROM dq_customer_id_duplicates
    UNION ALL SELECT 'product_listing' FROM silver_crm_prd_info
    UNION ALL SELECT 'sales_listing' FROM silver_crm_sales_details
    UNION ALL SELECT 'location_listing' FROM silver_erp_loc_a101
), checks AS (
    SELECT unnest(['product_primary_key', 'product_name_spaces', 'product_cost', 'product_line_values',
                   'product_date_range', 'product_listing', 'sales_due_date', 'sales_date_order',
                   'sales_reconciliation', 'sales_required_keys', 'sales_duplicate_lines', 'sales_outliers',
                   'sales_listing', 'birthdate_range', 'gender_values', 'customer_id_null', 'customer_id_duplicates',
                   'gender_accepted', 'customer_age', 'customer_id_blank', 'location_id_missing',
                   'location_id_separator', 'country_values', 'country_missing', 'location_listing']) AS check_name
)
SELECT c.check_name, count(f.check_name) AS row_count,
       if(regexp_matches(c.check_name, '_(values|listing)$'), NULL, row_count = 0) AS passed
FROM checks c
LEFT JOIN findings f ON f.check_name = c.check_name
GROUP BY c.check_name
