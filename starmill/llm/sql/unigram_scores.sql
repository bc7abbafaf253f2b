-- The folds and the add-one baseline.
WITH tokens AS (
    SELECT row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT doc_id, text, row_number() OVER () AS row_no FROM documents)
), counts AS (
    SELECT token, count(*) AS trained FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(trained), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(trained) AS n_known, train_tokens,
    sum(log10((coalesce(trained, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, held_out, train_tokens
