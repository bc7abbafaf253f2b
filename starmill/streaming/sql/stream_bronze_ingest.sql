SELECT file_name, feed, count(p.line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM (SELECT DISTINCT file_name, feed FROM feed_lines WHERE feed IN (SELECT table_name FROM feed_tallies))
LEFT JOIN parsed_feed_lines p USING (file_name, feed)
GROUP BY file_name, feed
