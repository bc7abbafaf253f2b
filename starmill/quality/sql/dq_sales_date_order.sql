SELECT * EXCLUDE (check_name) FROM dq_sales_rows WHERE check_name = 'sales_date_order'
