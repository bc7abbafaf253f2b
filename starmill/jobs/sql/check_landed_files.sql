WITH required(feed, header) AS (VALUES
    ('crm_cust_info', 'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date'),
    ('crm_prd_info', 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt'),
    ('crm_sales_details',
     'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price'),
    ('erp_cust_az12', 'cid,bdate,gen'), ('erp_loc_a101', 'cid,cntry'), ('erp_px_cat_g1v2', 'id,cat,subcat,maintenance')
), files AS (
    SELECT feed, file_name, count(*) FILTER (line_no <> 1) AS lines,
           max(regexp_replace(line, '^\x{FEFF}|\r$', '', 'g')) FILTER (line_no = 1) AS first_line
    FROM feed_lines GROUP BY feed, file_name
)
SELECT feed, file_name, coalesce(lines, 0) AS data_lines,
       CASE WHEN file_name IS NULL THEN 'absent' WHEN header IS NULL THEN 'unknown_feed'
            WHEN upper(first_line) IS DISTINCT FROM upper(header) THEN 'wrong_header'
            WHEN lines = 0 THEN 'no_data' ELSE 'ready' END AS status,
       file_name IS NULL AS blocking
FROM files FULL JOIN required USING (feed)
