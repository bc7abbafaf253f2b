WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
           count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM gold_fact_sales
    GROUP BY order_month
)
SELECT *,
       (SELECT sum(e.sales_amount) FROM months e
        WHERE year(e.order_month) = year(m.order_month) AND e.order_month <= m.order_month)::BIGINT AS year_to_date,
       (SELECT e.sales_amount FROM months e WHERE e.order_month + INTERVAL 1 YEAR = m.order_month) AS prior_year_amount
FROM months m
