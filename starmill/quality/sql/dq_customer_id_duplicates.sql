SELECT min(d.cid) AS cid, count(*) AS cnt
FROM silver_erp_cust_az12 d
GROUP BY upper(rtrim(d.cid, ' '))
HAVING cnt >= 2
