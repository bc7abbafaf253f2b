SELECT min(s.sls_ord_num) AS sls_ord_num, min(s.sls_prd_key) AS sls_prd_key, count(*) AS duplicate_count
FROM crm_sales_details s
GROUP BY upper(rtrim(s.sls_ord_num, ' ')), upper(rtrim(s.sls_prd_key, ' '))
HAVING duplicate_count >= 2
