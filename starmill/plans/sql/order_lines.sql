-- Cleansed order lines in business terms, with text keys in the form in which they are compared.
SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number,
       sls_cust_id AS customer_id, sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM silver_crm_sales_details
