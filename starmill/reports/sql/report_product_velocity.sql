SELECT *,
       (sum(quantity) OVER (history RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS quantity_7d,
       (sum(quantity) OVER (history RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS quantity_28d,
       (order_date - lag(order_date) OVER history)::INTEGER AS gap_days
FROM (
    SELECT product_number, order_date, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM order_lines
    WHERE product_number IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_number, order_date
)
WINDOW history AS (PARTITION BY product_number ORDER BY order_date)
