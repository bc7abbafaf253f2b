SELECT * FROM erp_loc_a101 WHERE coalesce(trim(cntry, ' '), '') = ''
