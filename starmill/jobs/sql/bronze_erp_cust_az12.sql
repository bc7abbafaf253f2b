SELECT fields[1] AS cid, try_cast(fields[2] AS DATE) AS bdate, fields[3] AS gen
FROM parsed_feed_lines
WHERE feed = 'erp_cust_az12' AND reason IS NULL
