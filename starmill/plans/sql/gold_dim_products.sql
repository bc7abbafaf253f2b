SELECT row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
                    maintenance NULLS FIRST, product_cost, product_line) AS product_key, *
FROM (
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
           cat AS category, subcat AS subcategory, maintenance, prd_cost AS product_cost, prd_line AS product_line,
           prd_start_dt AS start_date
    FROM silver_crm_prd_info
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(cat_id, ' ')) = upper(rtrim(id, ' '))
    WHERE prd_end_dt IS NULL
)
