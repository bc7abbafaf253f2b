SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key, *
FROM (
    SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
           cntry AS country, cst_marital_status AS marital_status,
           coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthdate, cst_create_date AS create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 d ON upper(rtrim(cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(cst_key, ' ')) = upper(rtrim(l.cid, ' '))
)
