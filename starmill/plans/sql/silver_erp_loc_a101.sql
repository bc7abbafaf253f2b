SELECT replace(cid, '-', '') AS cid,
       coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(cntry, ' '))],
                nullif(trim(cntry, ' '), ''), 'n/a') AS cntry,
       TIMESTAMP '2026-01-01' AS dwh_create_date
FROM erp_loc_a101
