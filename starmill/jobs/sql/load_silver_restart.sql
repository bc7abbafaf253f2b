WITH faults AS (
    SELECT 1 FROM sales_records
    WHERE delivered_at IS NULL
      AND (len(raw_order_dt::VARCHAR) = 8 AND sls_order_dt IS NULL
           OR len(raw_ship_dt::VARCHAR) = 8 AND sls_ship_dt IS NULL
           OR len(raw_due_dt::VARCHAR) = 8 AND sls_due_dt IS NULL
           OR raw_price = -2147483648
           OR sls_quantity * abs(raw_price::BIGINT) NOT BETWEEN -2147483648 AND 2147483647
           OR coalesce(raw_price, 0) <= 0 AND raw_sales = -2147483648 AND sls_quantity = -1)
)
SELECT run_no, step, table_name,
       CASE WHEN step < 3 OR NOT EXISTS (FROM faults) THEN ['loaded', 'kept'][run_no]
            WHEN run_no = 2 THEN 'loaded' WHEN step = 3 THEN 'failed' ELSE 'skipped' END AS status,
       if(run_no = 1 AND step >= 3 AND EXISTS (FROM faults), NULL, rows_loaded) AS rows_stored
FROM (SELECT *, unnest([1, 2]) AS run_no FROM load_silver)
