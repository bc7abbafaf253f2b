WITH records AS (
    SELECT 'crm_cust_info' AS table_name, to_json(t) AS record FROM crm_cust_info t
    UNION ALL SELECT 'crm_prd_info', to_json(t) FROM crm_prd_info t
    UNION ALL SELECT 'crm_sales_details', to_json(t) FROM crm_sales_details t
    UNION ALL SELECT 'erp_cust_az12', to_json(t) FROM erp_cust_az12 t
    UNION ALL SELECT 'erp_loc_a101', to_json(t) FROM erp_loc_a101 t
    UNION ALL SELECT 'erp_px_cat_g1v2', to_json(t) FROM erp_px_cat_g1v2 t
), counted AS (
    SELECT table_name, column_name,
           if(data_type = 'TIMESTAMP', left(record ->> column_name, 19), record ->> column_name) AS shown,
           if(data_type LIKE '%INT%', try_cast(shown AS BIGINT), 0) AS number, count(record) AS n
    FROM information_schema.columns
    LEFT JOIN records USING (table_name)
    WHERE regexp_matches(table_name, '^(crm|erp)_') AND table_name NOT LIKE '%delta'
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS null_count, count(shown) AS distinct_count,
       any_value(shown ORDER BY number, shown) AS min_value,
       any_value(shown ORDER BY number DESC, shown DESC) AS max_value,
       any_value(shown ORDER BY n DESC, number, shown) AS top_value,
       coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
