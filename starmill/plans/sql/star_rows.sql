-- The fact with every column of both dimensions.
SELECT *
FROM gold_fact_sales
LEFT JOIN gold_dim_products USING (product_key)
LEFT JOIN gold_dim_customers USING (customer_key)
