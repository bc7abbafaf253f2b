SELECT 'dim_customers' AS object_name, count(*) AS row_count, count(DISTINCT customer_key) AS customer_keys,
       NULL::BIGINT AS product_keys, 0::BIGINT AS unmatched_rows
FROM gold_dim_customers
UNION ALL
SELECT 'dim_products', count(*), NULL, count(DISTINCT product_key), 0 FROM gold_dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
       count(*) - count(customer_key + product_key)
FROM gold_fact_sales
