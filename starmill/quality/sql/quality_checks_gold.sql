WITH counts(check_name, row_count) AS (
    SELECT 'customer_key_unique', count(*) - count(DISTINCT customer_key) FROM gold_dim_customers
    UNION ALL
    SELECT 'customer_listed_once', count(customer_id) - count(DISTINCT customer_id) FROM gold_dim_customers
    UNION ALL
    SELECT 'customer_key_present', count(*) FROM gold_fact_sales WHERE customer_key IS NULL
    UNION ALL
    SELECT 'customer_key_known', count(customer_key)
    FROM gold_fact_sales ANTI JOIN gold_dim_customers USING (customer_key)
    UNION ALL
    SELECT 'product_key_unique', count(*) - count(DISTINCT product_key) FROM gold_dim_products
    UNION ALL
    SELECT 'product_listed_once', count(product_number) - count(DISTINCT upper(rtrim(product_number, ' ')))
    FROM gold_dim_products
    UNION ALL
    SELECT 'product_key_present', count(*) FROM gold_fact_sales WHERE product_key IS NULL
    UNION ALL
    SELECT 'product_key_known', count(product_key)
    FROM gold_fact_sales ANTI JOIN gold_dim_products USING (product_key)
)
SELECT *, row_count = 0 AS passed FROM counts
