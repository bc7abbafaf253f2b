SELECT DISTINCT raw_sales AS old_sls_sales, sls_quantity, raw_price AS old_sls_price, sls_sales, sls_price
FROM sales_records
WHERE delivered_at IS NULL
  AND (least(raw_sales, sls_quantity, raw_price) > 0 AND raw_sales = sls_quantity::BIGINT * raw_price) IS NOT TRUE
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
