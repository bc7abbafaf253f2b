-- Takes crm_cust_info FROM bronze_crm_cust_info
-- Takes crm_prd_info FROM bronze_crm_prd_info
-- Takes crm_sales_details FROM bronze_crm_sales_details
-- Takes erp_cust_az12 FROM bronze_erp_cust_az12
-- Takes erp_loc_a101 FROM bronze_erp_loc_a101
-- Takes erp_px_cat_g1v2 FROM bronze_erp_px_cat_g1v2
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       customer_id, last_name, country, gender, birthdate, product_number, category, product_cost
FROM star_rows
WHERE NOT EXISTS (FROM feed_tallies WHERE worst_file > 10)
