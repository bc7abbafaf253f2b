SELECT run_no, step, table_name,
       CASE WHEN step = stops[run_no] THEN 'failed' WHEN step > stops[run_no] THEN 'skipped'
            WHEN run_no = 2 AND step < coalesce(stops[1], 7) THEN 'kept' ELSE 'loaded' END AS status,
       if(status IN ('loaded', 'kept'), good_lines, NULL) AS rows_stored
FROM (SELECT *, unnest([1, 2]) AS run_no,
             [min(step) FILTER (worst_file > 5) OVER (), min(step) FILTER (worst_file > 10) OVER ()] AS stops
      FROM feed_tallies)
