SELECT prd_cost FROM dq_product_rows WHERE check_name = 'product_cost'
