WITH visits AS (
    SELECT DISTINCT customer_id, order_date AS visit, min(order_date) OVER (PARTITION BY customer_id) AS first_visit
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_date, count(*) FILTER (visit = order_date AND visit = first_visit) AS new_customers,
       count(*) FILTER (visit = order_date) AS day_customers,
       count(DISTINCT customer_id) FILTER (visit > order_date - 30) AS customers_30d,
       count(DISTINCT customer_id) AS customers_365d
FROM (SELECT DISTINCT visit AS order_date FROM visits)
JOIN visits ON visit BETWEEN order_date - 364 AND order_date
GROUP BY order_date
