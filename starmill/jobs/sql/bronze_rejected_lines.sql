SELECT * EXCLUDE (fields) FROM parsed_feed_lines WHERE reason IS NOT NULL
