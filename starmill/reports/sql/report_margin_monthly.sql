SELECT *, sales_amount - cost_amount AS margin, margin / nullif(sales_amount, 0) AS margin_rate
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, upper(rtrim(f.category_id, ' ')) AS category_id,
           count(*) AS line_count, sum(f.sales_amount)::BIGINT AS sales_amount,
           sum(quantity::BIGINT * product_cost)::BIGINT AS cost_amount
    FROM fact_sales_as_of f
    WHERE version_start IS NOT NULL AND f.sales_amount IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
