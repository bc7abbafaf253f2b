-- The measures and the base rules.
WITH worded AS (
    SELECT doc_id, row_number() OVER () AS row_no,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + range) AS places FROM repeated, range(5) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (row_no)
