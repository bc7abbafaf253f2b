SELECT time_bucket(INTERVAL 6 HOURS, delivered_at) - to_hours(earlier) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end, count(*) AS line_count,
       count(*) - count(sls_ord_num || sls_prd_key || sls_cust_id) AS missing_key_count,
       count(*) - count(sls_order_dt) AS undated_count,
       count(*) FILTER ([sls_sales, sls_price] IS DISTINCT FROM [raw_sales, raw_price]) AS repaired_count,
       count(*) FILTER (delivered_at::DATE - sls_order_dt > 7) AS late_count
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM sales_records WHERE delivered_at IS NOT NULL)
GROUP BY window_start
