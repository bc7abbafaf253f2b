WITH spans AS (
    SELECT order_date, shipping_date, due_date, count(*) AS n, sum(sales_amount) AS amount
    FROM order_lines
    WHERE order_date IS NOT NULL AND (shipping_date IS NULL OR shipping_date >= order_date)
    GROUP BY ALL
)
SELECT backlog_date, coalesce(sum(n) FILTER (order_date = backlog_date), 0)::BIGINT AS ordered_lines,
       coalesce(sum(n) FILTER (shipping_date = backlog_date), 0)::BIGINT AS shipped_lines,
       coalesce(sum(n) FILTER (shipping_date IS DISTINCT FROM backlog_date), 0)::BIGINT AS open_lines,
       coalesce(sum(amount) FILTER (shipping_date IS DISTINCT FROM backlog_date), 0)::BIGINT AS open_amount,
       coalesce(sum(n) FILTER (shipping_date IS DISTINCT FROM backlog_date AND due_date < backlog_date), 0)::BIGINT
           AS overdue_lines
FROM (SELECT order_date AS backlog_date FROM spans UNION SELECT shipping_date FROM spans)
JOIN spans ON backlog_date BETWEEN order_date AND coalesce(shipping_date, DATE '9999-12-31')
GROUP BY backlog_date
