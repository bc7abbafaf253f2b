SELECT year(order_date)::INTEGER AS order_year, order_number, order_date, customer_id, first_name, last_name, country,
       product_number, product_name, category, sales_amount, quantity
FROM star_rows
