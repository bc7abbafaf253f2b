SELECT fields[1] AS cid, fields[2] AS cntry
FROM parsed_feed_lines
WHERE feed = 'erp_loc_a101' AND reason IS NULL
