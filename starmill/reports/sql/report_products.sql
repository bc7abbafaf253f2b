SELECT product_key, product_number, category, product_cost,
       count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count, count(DISTINCT customer_key) AS customer_count,
       count(DISTINCT date_trunc('month', order_date)) AS months_sold, coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount, max(order_date) AS last_order_date,
       coalesce(sum(f.sales_amount), 0) / nullif(sum(f.quantity), 0) AS average_price
FROM gold_dim_products
LEFT JOIN gold_fact_sales f USING (product_key)
GROUP BY product_key, product_number, category, product_cost
