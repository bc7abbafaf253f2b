SELECT sls_order_dt AS order_date, count(*) AS line_count, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM latest_delivered_lines
GROUP BY order_date
