SELECT COLUMNS('^sls_')
FROM (SELECT DISTINCT * EXCLUDE (delivered_at) FROM sales_records WHERE delivered_at IS NOT NULL)
