SELECT try_cast(fields[1] AS BIGINT) AS prd_id, fields[2] AS prd_key, fields[3] AS prd_nm,
       try_cast(fields[4] AS INTEGER) AS prd_cost, fields[5] AS prd_line,
       try_cast(trim(fields[6]) AS TIMESTAMP) AS prd_start_dt, try_cast(trim(fields[7]) AS TIMESTAMP) AS prd_end_dt
FROM parsed_feed_lines
WHERE feed = 'crm_prd_info' AND reason IS NULL
