SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, upper(rtrim(sls_prd_key, ' ')) AS product_number,
       count(*) FILTER (action IS NULL) AS lines_before,
       coalesce(sum(sls_sales) FILTER (action IS NULL), 0)::BIGINT AS amount_before,
       count(action) AS lines_after,
       coalesce(sum(sls_sales) FILTER (action IS NOT NULL), 0)::BIGINT AS amount_after
FROM (FROM silver_crm_sales_details UNION ALL BY NAME FROM merge_sales_lines)
GROUP BY order_month, product_number
HAVING lines_before <> lines_after OR amount_before <> amount_after
