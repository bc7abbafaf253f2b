WITH counted AS (
    SELECT 'crm_cust_info' AS table_name, count(*) AS rows_read,
           MAP {'null_id_dropped': count(*) - count(cst_id),
                'superseded_dropped': count(cst_id) - count(DISTINCT cst_id)} AS rules
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', count(*),
           MAP {'cost_defaulted': count(*) - count(raw_cost),
                'end_date_changed': count(*) FILTER (raw_end::DATE IS DISTINCT FROM prd_end_dt)}
    FROM product_records
    UNION ALL
    SELECT 'crm_sales_details', count(*),
           MAP {'order_date_nulled': count(raw_order_dt) FILTER (sls_order_dt IS NULL),
                'ship_date_nulled': count(raw_ship_dt) FILTER (sls_ship_dt IS NULL),
                'due_date_nulled': count(raw_due_dt) FILTER (sls_due_dt IS NULL),
                'amount_changed': count(*) FILTER (raw_sales IS DISTINCT FROM sls_sales),
                'price_changed': count(*) FILTER (raw_price IS DISTINCT FROM sls_price)}
    FROM sales_records WHERE delivered_at IS NULL
    UNION ALL
    SELECT 'erp_cust_az12', count(*),
           MAP {'prefix_removed': count(*) FILTER (cid ILIKE 'nas%'),
                'birthdate_nulled': count(bdate) - (SELECT count(bdate) FROM silver_erp_cust_az12)}
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', count(*),
           MAP {'country_changed': count(*) FILTER (
               cntry IS NULL OR cntry <> trim(cntry, ' ') OR upper(cntry) IN ('', 'DE', 'US', 'USA'))}
    FROM erp_loc_a101
)
SELECT unnest(map_keys(rules)) AS rule_name, table_name, rows_read, unnest(map_values(rules)) AS rows_affected
FROM counted
