SELECT upper(rtrim(number, ' ')) AS customer_number, count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'demographics') AS demographic_rows,
       count(*) FILTER (source = 'locations') AS location_rows,
       count(DISTINCT nullif(gender, 'n/a')) = 2 AS gender_conflict
FROM (
    SELECT 'crm' AS source, cst_key AS number, cst_gndr AS gender FROM silver_crm_cust_info
    UNION ALL SELECT 'demographics', cid, gen FROM silver_erp_cust_az12
    UNION ALL SELECT 'locations', cid, NULL FROM silver_erp_loc_a101
)
WHERE rtrim(number, ' ') <> ''
GROUP BY customer_number
HAVING gender_conflict OR [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
