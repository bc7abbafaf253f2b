WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, upper(rtrim(cst_key, ' ')) AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
), links AS (
    SELECT x.cst_id AS a, y.cst_id AS b FROM numbers x JOIN numbers y USING (number) WHERE number <> ''
    UNION SELECT customer_id_a, customer_id_b FROM customer_match_candidates
    UNION SELECT customer_id_b, customer_id_a FROM customer_match_candidates
), reach AS (
    SELECT cst_id AS customer_id, cst_id AS reached FROM numbers
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = reached
)
SELECT customer_id, min(reached) AS master_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY customer_id
