SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_sales AS sales_amount, sls_quantity AS quantity,
       prd_id AS product_id, cat_id AS category_id, prd_cost AS product_cost, prd_start_dt AS version_start
FROM (SELECT *, row_number() OVER () AS line_id FROM silver_crm_sales_details)
LEFT JOIN silver_crm_prd_info
       ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
      AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY line_id
                           ORDER BY prd_start_dt DESC, prd_id NULLS FIRST, cat_id NULLS FIRST, prd_cost) = 1
