-- The last delivered version of each order line that has an identity, cleansed.
SELECT COLUMNS('^sls_')
FROM sales_records
WHERE delivered_at IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY upper(rtrim(sls_ord_num, ' ')), upper(rtrim(sls_prd_key, ' '))
    ORDER BY delivered_at DESC, sls_ord_num, sls_prd_key, sls_cust_id NULLS FIRST, raw_order_dt NULLS FIRST,
             raw_ship_dt NULLS FIRST, raw_due_dt NULLS FIRST, raw_sales NULLS FIRST, sls_quantity NULLS FIRST,
             raw_price NULLS FIRST) = 1
