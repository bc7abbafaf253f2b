-- Every stored and delivered order line, cleansed, beside its raw values.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       try_cast(if(r.sls_sales > 0 AND expected IS NULL, r.sls_sales, expected) AS INTEGER) AS sls_sales,
       sls_quantity,
       try_cast(if(r.sls_price > 0, r.sls_price, r.sls_sales::BIGINT // nullif(sls_quantity, 0)) AS INTEGER)
           AS sls_price,
       delivered_at, r.sls_order_dt AS raw_order_dt, r.sls_ship_dt AS raw_ship_dt, r.sls_due_dt AS raw_due_dt,
       r.sls_sales AS raw_sales, r.sls_price AS raw_price
FROM (
    SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected,
           [if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
) r
