SELECT master_id, cluster_size AS account_count,
       arg_max(first_name, newness) FILTER (first_name NOT IN ('', 'n/a')) AS first_name,
       arg_max(last_name, newness) FILTER (last_name NOT IN ('', 'n/a')) AS last_name,
       arg_max(country, newness) FILTER (country NOT IN ('', 'n/a')) AS country,
       arg_max(marital_status, newness) FILTER (marital_status <> 'n/a') AS marital_status,
       arg_max(gender, newness) FILTER (gender <> 'n/a') AS gender,
       arg_max(birthdate, newness) FILTER (birthdate IS NOT NULL) AS birthdate
FROM (SELECT *, row_number() OVER (ORDER BY create_date NULLS FIRST, customer_key) AS newness FROM gold_dim_customers)
JOIN customer_identity_clusters USING (customer_id)
GROUP BY master_id, cluster_size
