WITH gaps AS (
    SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, delivered_at, sls_sales,
           delivered_at > lag(delivered_at) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')) ORDER BY delivered_at)
                          + INTERVAL 6 HOURS AS after_silence
    FROM sales_records
    WHERE delivered_at IS NOT NULL AND sls_ord_num IS NOT NULL
)
SELECT order_number, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
       count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY order_number ORDER BY delivered_at) AS burst
      FROM gaps)
GROUP BY order_number, burst
