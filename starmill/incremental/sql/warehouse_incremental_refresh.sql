-- Takes silver_crm_cust_info FROM merge_customers
-- Takes silver_crm_prd_info FROM merge_product_versions
-- Takes silver_crm_sales_details FROM merge_sales_lines
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       customer_id, product_number
FROM star_rows
