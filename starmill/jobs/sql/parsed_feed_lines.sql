-- Every data line of the six feeds with its fields (null where empty) and the reason it is bad, if any.
-- A feed's layout has one letter per field: Long, Int, String, Date or Timestamp.
WITH layouts(feed, layout) AS (
    VALUES ('crm_cust_info', 'LSSSSSD'), ('crm_prd_info', 'LSSISTT'), ('crm_sales_details', 'SSLIIIIII'),
           ('erp_cust_az12', 'SDS'), ('erp_loc_a101', 'SS'), ('erp_px_cat_g1v2', 'SSSS')
), cells AS (
    SELECT file_name, line_no, feed, line, layout, fields, unnest(fields) AS field, trim(field, ' ') AS bare,
           layout[generate_subscripts(fields, 1)] AS kind
    FROM (SELECT *, [nullif(f, '') FOR f IN string_split(regexp_replace(line, '\r$', ''), ',')] AS fields
          FROM feed_lines WHERE line_no <> 1)
    JOIN layouts USING (feed)
)
SELECT file_name, line_no, feed, line, fields,
       CASE WHEN len(fields) <> len(layout) THEN 'field_count'
            WHEN NOT bool_and(field IS NULL OR CASE kind
                WHEN 'S' THEN true
                WHEN 'L' THEN regexp_full_match(bare, '[-+]?\d+') AND try_cast(bare AS BIGINT) IS NOT NULL
                WHEN 'I' THEN regexp_full_match(bare, '[-+]?\d+') AND try_cast(bare AS INTEGER) IS NOT NULL
                ELSE regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND (kind = 'T' OR len(bare) = 10)
                     AND bare >= '0001' AND try_cast(bare[1:10] AS DATE) IS NOT NULL END) THEN 'bad_value'
            WHEN bool_or(kind = 'S' AND len(field) > 50) THEN 'too_long' END AS reason
FROM cells
GROUP BY file_name, line_no, feed, line, fields, layout
