SELECT min(l.cntry) AS cntry FROM silver_erp_loc_a101 l GROUP BY upper(l.cntry)
