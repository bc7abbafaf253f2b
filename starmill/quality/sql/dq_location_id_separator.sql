SELECT layer, min(l.cid) AS cid
FROM (SELECT 'bronze' AS layer, cid FROM erp_loc_a101 UNION ALL SELECT 'silver', cid FROM silver_erp_loc_a101) l
WHERE contains(l.cid, '-')
GROUP BY layer, upper(rtrim(l.cid, ' '))
