WITH codes AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS code,
           MAP {'S': 'Single', 'M': 'Married'} AS labels
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, MAP {'F': 'Female', 'M': 'Male'} FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', 'prd_line', prd_line, MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
    FROM crm_prd_info
    UNION ALL
    SELECT 'erp_cust_az12', 'gen', gen, MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
    FROM erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', 'cntry', cntry, MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}
    FROM erp_loc_a101
)
SELECT table_name, column_name, code,
       coalesce(labels[upper(trim(code, ' '))], if(column_name = 'cntry', nullif(trim(code, ' '), ''), NULL), 'n/a')
           AS label,
       count(*) AS row_count
FROM codes
GROUP BY ALL
