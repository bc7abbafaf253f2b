-- Two names are at most one edit apart if they agree before some position and again after it.
-- The built-in edit distance would count bytes and not characters.
WITH named AS (
    SELECT DISTINCT customer_id, birthdate, upper(first_name) AS given, upper(last_name) AS family
    FROM gold_dim_customers
    WHERE first_name <> '' AND last_name <> ''
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
       min(a.family <> b.family)::INTEGER AS name_distance
FROM named a
JOIN named b USING (birthdate, given)
WHERE a.customer_id < b.customer_id
  AND list_bool_or([left(a.family, i) = left(b.family, i)
                    AND (a.family[i + 2:] IN (b.family[i + 1:], b.family[i + 2:])
                         OR a.family[i + 1:] = b.family[i + 2:])
                    FOR i IN range(len(a.family) + 1)])
GROUP BY ALL
