SELECT *
FROM (
    SELECT n.cst_id,
           unnest(['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'])
               AS column_name,
           if(o.cst_id IS NULL, 'added', 'changed') AS change_type,
           unnest([o.cst_key, o.cst_firstname, o.cst_lastname, o.cst_marital_status, o.cst_gndr,
                   o.cst_create_date::VARCHAR]) AS old_value,
           unnest([n.cst_key, n.cst_firstname, n.cst_lastname, n.cst_marital_status, n.cst_gndr,
                   n.cst_create_date::VARCHAR]) AS new_value
    FROM merge_customers n
    LEFT JOIN silver_crm_cust_info o ON o.cst_id = n.cst_id
)
WHERE old_value IS DISTINCT FROM new_value
