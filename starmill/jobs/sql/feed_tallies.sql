-- Per feed, in load order: its good and bad lines, and the most bad lines in one of its files.
SELECT step, table_name, coalesce(sum(good), 0)::BIGINT AS good_lines, coalesce(sum(bad), 0)::BIGINT AS bad_lines,
       coalesce(max(bad), 0) AS worst_file
FROM (VALUES (1, 'crm_cust_info'), (2, 'crm_prd_info'), (3, 'crm_sales_details'), (4, 'erp_cust_az12'),
             (5, 'erp_loc_a101'), (6, 'erp_px_cat_g1v2')) AS steps(step, table_name)
LEFT JOIN (SELECT feed, count(*) - count(reason) AS good, count(reason) AS bad
           FROM parsed_feed_lines GROUP BY feed, file_name) ON feed = table_name
GROUP BY step, table_name
