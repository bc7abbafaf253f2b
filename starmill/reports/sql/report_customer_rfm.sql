SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_number) AS order_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM order_lines
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2026-01-01'
    GROUP BY customer_id
)
