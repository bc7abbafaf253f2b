SELECT 'product_line_values' AS check_name, prd_line AS found_value FROM dq_product_line_values
UNION ALL SELECT 'gender_values', gen FROM dq_gender_values
UNION ALL SELECT 'birthdate_range', bdate::VARCHAR FROM dq_birthdate_range
UNION ALL SELECT 'country_values', cntry FROM dq_country_values
UNION ALL SELECT 'location_id_separator', cid FROM dq_location_id_separator WHERE layer = 'silver'
