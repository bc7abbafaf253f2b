WITH mentions AS (
    SELECT cat_id AS id, true AS is_product FROM silver_crm_prd_info WHERE prd_end_dt IS NULL
    UNION ALL
    SELECT id, false FROM erp_px_cat_g1v2
)
SELECT upper(rtrim(id, ' ')) AS category_id, count(*) FILTER (is_product) AS product_count,
       count(*) FILTER (NOT is_product) AS lookup_rows,
       CASE WHEN lookup_rows = 0 THEN 'missing' WHEN lookup_rows > 1 THEN 'repeated' ELSE 'unused' END AS finding
FROM mentions
WHERE id IS NOT NULL
GROUP BY category_id
HAVING lookup_rows <> 1 OR product_count = 0
