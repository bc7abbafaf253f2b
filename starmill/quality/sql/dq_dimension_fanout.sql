WITH sizes AS (
    SELECT 'customer' AS dimension, customer_id::VARCHAR AS business_key, count(*) AS dimension_rows
    FROM gold_dim_customers GROUP BY ALL
    UNION ALL
    SELECT 'product', upper(rtrim(product_number, ' ')), count(*) FROM gold_dim_products GROUP BY ALL
)
SELECT dimension, business_key, dimension_rows, coalesce(s.line_count, 0) AS line_count,
       coalesce(s.line_count, 0) * (dimension_rows - 1) AS extra_rows,
       coalesce(s.sales_amount, 0) * (dimension_rows - 1) AS extra_amount
FROM sizes
LEFT JOIN sales_by_business_key s USING (dimension, business_key)
WHERE business_key IS NOT NULL AND dimension_rows >= 2
