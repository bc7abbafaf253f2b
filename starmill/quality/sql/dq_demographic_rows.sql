SELECT unnest(list_distinct([if(cid IS NULL, 'customer_id_null', NULL),
                             if(trim(cid, ' ') = '', 'customer_id_blank', NULL),
                             if(gen IN ('Female', 'Male', 'n/a'), NULL, 'gender_accepted'),
                             if(year(bdate) < 1926, 'customer_age', NULL)])) AS check_name,
       cid, bdate, gen, (2026 - year(bdate))::INTEGER AS calculated_age
FROM silver_erp_cust_az12
