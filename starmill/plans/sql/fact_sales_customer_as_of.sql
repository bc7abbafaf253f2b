SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_sales AS sales_amount, sls_quantity AS quantity,
       version_no, customer_number, first_name, last_name, marital_status, gender, valid_from
FROM silver_crm_sales_details
LEFT JOIN dim_customers_history h
    ON h.customer_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
