SELECT *
FROM (SELECT 'bronze' AS layer, * FROM erp_cust_az12
      UNION ALL SELECT 'silver', cid, bdate, gen FROM silver_erp_cust_az12)
WHERE (upper(rtrim(gen, ' ')) IN ('FEMALE', 'MALE', 'N/A')) IS NOT TRUE
