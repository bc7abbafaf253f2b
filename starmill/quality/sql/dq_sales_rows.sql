SELECT unnest(failed) AS check_name, * EXCLUDE (failed)
FROM checked_sales
