WITH cells AS (
    SELECT unnest(['sls_sales', 'sls_quantity', 'sls_price']) AS column_name,
           unnest([sls_sales, sls_quantity, sls_price]) AS x, delivered_at IS NULL AS is_stored
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta)
), gaps AS (
    SELECT *, abs(count(x) FILTER (is_stored) OVER up_to / nullif(count(x) FILTER (is_stored) OVER whole, 0)
                  - count(x) FILTER (NOT is_stored) OVER up_to
                    / nullif(count(x) FILTER (NOT is_stored) OVER whole, 0)) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, count(x) FILTER (is_stored) AS stored_values,
       count(*) FILTER (is_stored AND x IS NULL) AS stored_nulls, count(x) FILTER (NOT is_stored) AS delivered_values,
       count(*) FILTER (NOT is_stored AND x IS NULL) AS delivered_nulls, max(gap) AS distance
FROM (VALUES ('sls_sales'), ('sls_quantity'), ('sls_price')) AS measures(column_name)
LEFT JOIN gaps USING (column_name)
GROUP BY column_name
