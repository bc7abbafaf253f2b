SELECT grouping(order_year, category, country)::INTEGER AS rollup_level, order_year, category, country,
       count(*) AS line_count, count(DISTINCT customer_key) AS customer_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (
    SELECT year(order_date)::INTEGER AS order_year, upper(rtrim(category, ' ')) AS category,
           upper(rtrim(country, ' ')) AS country, customer_key, sales_amount
    FROM star_rows
)
GROUP BY CUBE (order_year, category, country)
HAVING line_count > 0
