SELECT step, table_name,
       CASE WHEN step = stop THEN 'failed' WHEN step > stop THEN 'skipped' ELSE 'loaded' END AS status,
       if(status = 'loaded', good_lines, NULL) AS rows_loaded, if(status = 'skipped', NULL, bad_lines) AS rows_rejected
FROM (SELECT *, min(step) FILTER (worst_file > 10) OVER () AS stop FROM feed_tallies)
