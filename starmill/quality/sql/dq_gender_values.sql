SELECT gen FROM silver_erp_cust_az12 GROUP BY ALL
