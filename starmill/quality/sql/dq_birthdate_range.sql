SELECT bdate
FROM silver_erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2026-01-01'
GROUP BY ALL
