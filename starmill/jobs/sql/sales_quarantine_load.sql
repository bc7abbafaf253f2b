SELECT * EXCLUDE (failed, found), if(found = [], 'accepted', 'quarantine') AS target,
       nullif(array_to_string(list_sort(found), ','), '') AS reasons
FROM (
    SELECT *, failed || list_distinct([
        if(sls_cust_id IS NOT NULL AND NOT EXISTS (FROM crm_cust_info WHERE cst_id = sls_cust_id),
           'unknown_customer', NULL),
        if(sls_prd_key IS NOT NULL AND NOT EXISTS (
               FROM silver_crm_prd_info
               WHERE prd_end_dt IS NULL AND upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))),
           'unknown_product', NULL)]) AS found
    FROM checked_sales
)
