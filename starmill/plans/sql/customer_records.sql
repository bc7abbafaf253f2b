-- Every stored and delivered customer record, cleansed. raw_rank orders the records by their raw values.
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, delivered_at,
       rank() OVER (ORDER BY r.cst_key NULLS FIRST, r.cst_firstname NULLS FIRST, r.cst_lastname NULLS FIRST,
                             r.cst_marital_status NULLS FIRST, r.cst_gndr NULLS FIRST) AS raw_rank
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta) r
