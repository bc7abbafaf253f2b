SELECT customer_key, customer_id, country, (2026 - year(birthdate))::INTEGER AS age,
       count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count, count(DISTINCT product_key) AS product_count,
       coalesce(sum(f.quantity), 0)::BIGINT AS quantity, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       coalesce(sum(f.sales_amount), 0) / nullif(order_count, 0) AS average_order_value
FROM gold_dim_customers
LEFT JOIN gold_fact_sales f USING (customer_key)
GROUP BY customer_key, customer_id, country, age
