-- What was sold under each customer id and each product number.
SELECT dimension, business_key, count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT unnest(['customer', 'product']) AS dimension,
             unnest([customer_id::VARCHAR, product_number]) AS business_key, *
      FROM order_lines)
GROUP BY dimension, business_key
