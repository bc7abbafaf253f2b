SELECT order_number, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS line_count,
       count(DISTINCT product_number) AS product_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
       if(bool_and(shipping_date IS NOT NULL), max(shipping_date), NULL) AS completed_date,
       count(DISTINCT customer_id) > 1 OR count(DISTINCT order_date) > 1 AS has_conflict
FROM order_lines
WHERE order_number IS NOT NULL
GROUP BY order_number
