SELECT if(year(order_date) >= year(birthdate), (year(order_date) - year(birthdate)) // 10 * 10, NULL)::INTEGER
           AS age_band,
       gender, marital_status, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(sales_amount) FILTER (product_line = 'Mountain'), 0)::BIGINT AS mountain_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'Road'), 0)::BIGINT AS road_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'Touring'), 0)::BIGINT AS touring_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'Other Sales'), 0)::BIGINT AS other_sales_amount,
       coalesce(sum(sales_amount) FILTER (product_line = 'n/a' OR product_key IS NULL), 0)::BIGINT AS unknown_amount
FROM star_rows
WHERE customer_key IS NOT NULL
GROUP BY ALL
