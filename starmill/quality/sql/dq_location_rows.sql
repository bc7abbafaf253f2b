SELECT 'location_id_missing' AS check_name, * FROM dq_location_id_missing
UNION ALL
SELECT 'country_missing', * FROM dq_country_missing
