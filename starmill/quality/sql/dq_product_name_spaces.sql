SELECT prd_nm FROM dq_product_rows WHERE check_name = 'product_name_spaces'
