SELECT country, order_month, len(days) AS line_count, list_sum(days) / line_count AS mean_days,
       days[(line_count + 1) // 2] AS median_days, days[(95 * line_count + 99) // 100] AS p95_days, late_count
FROM (
    SELECT upper(rtrim(s.country, ' ')) AS country, date_trunc('month', order_date)::DATE AS order_month,
           list_sort(list((shipping_date - order_date)::INTEGER)) AS days,
           count(*) FILTER (shipping_date > due_date) AS late_count
    FROM star_rows s
    WHERE shipping_date >= order_date
    GROUP BY ALL
)
