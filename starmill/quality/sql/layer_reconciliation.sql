WITH lower_layers AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS raw_rows,
           coalesce(sum(raw_sales), 0)::BIGINT AS raw_amount,
           count(*) FILTER (raw_sales IS DISTINCT FROM sls_sales) AS repaired_rows,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM sales_records WHERE delivered_at IS NULL GROUP BY order_month
), star AS (
    SELECT date_trunc('month', order_date)::DATE AS gold_month, count(*) AS gold_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM gold_fact_sales GROUP BY gold_month
)
SELECT * EXCLUDE (gold_month) FROM lower_layers JOIN star ON order_month IS NOT DISTINCT FROM gold_month
