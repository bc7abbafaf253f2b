SELECT product_number, sales_amount, row_number() OVER ranking AS sales_rank,
       sum(sales_amount) OVER ranking / sum(sales_amount) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(sales_amount) OVER ranking - sales_amount) < 80 * sum(sales_amount) OVER () THEN 'A'
            WHEN 100 * (sum(sales_amount) OVER ranking - sales_amount) < 95 * sum(sales_amount) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_number, sum(sales_amount)::BIGINT AS sales_amount FROM order_lines GROUP BY product_number)
WHERE product_number IS NOT NULL AND sales_amount > 0
WINDOW ranking AS (ORDER BY sales_amount DESC, product_number)
