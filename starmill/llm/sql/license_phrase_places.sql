-- The columns that follow from the three base phrases.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS row_no
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), labelled AS (
    SELECT row_no, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER ahead = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER ahead = 'public' AND lead(word, 2) OVER ahead = 'license' THEN 'gpl'
    END AS label
    FROM placed WINDOW ahead AS (PARTITION BY row_no ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN labelled USING (row_no) GROUP BY row_no, doc_id, n_words
