SELECT country, order_year,
       (row_number() OVER (PARTITION BY country, order_year ORDER BY sales_amount DESC, product_key))::INTEGER
           AS sales_rank,
       product_key, product_number, product_name, sales_amount
FROM (
    SELECT upper(rtrim(s.country, ' ')) AS country,
           year(order_date)::INTEGER AS order_year, product_key, product_number,
           product_name, coalesce(sum(s.sales_amount), 0)::BIGINT AS sales_amount
    FROM star_rows s
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
