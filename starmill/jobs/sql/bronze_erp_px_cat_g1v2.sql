SELECT fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintenance
FROM parsed_feed_lines
WHERE feed = 'erp_px_cat_g1v2' AND reason IS NULL
