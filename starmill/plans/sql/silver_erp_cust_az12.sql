SELECT if(upper(cid[1:3]) = 'NAS', cid[4:], cid) AS cid,
       if(bdate BETWEEN DATE '1900-01-01' AND DATE '2026-01-01', bdate, NULL) AS bdate,
       coalesce(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(gen, ' '))],
                'n/a') AS gen,
       TIMESTAMP '2026-01-01' AS dwh_create_date
FROM erp_cust_az12
