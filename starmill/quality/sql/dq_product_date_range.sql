SELECT * EXCLUDE (check_name) FROM dq_product_rows WHERE check_name = 'product_date_range'
