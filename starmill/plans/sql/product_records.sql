-- Every stored product version, cleansed, beside the raw values that cleansing replaces.
SELECT prd_id, replace(r.prd_key[1:5], '-', '_') AS cat_id, r.prd_key[7:] AS prd_key, prd_nm,
       coalesce(r.prd_cost, 0) AS prd_cost,
       coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(r.prd_line, ' '))],
                'n/a') AS prd_line,
       r.prd_start_dt::DATE AS prd_start_dt,
       lead(r.prd_start_dt::DATE) OVER (
           PARTITION BY upper(rtrim(r.prd_key, ' '))
           ORDER BY r.prd_start_dt NULLS FIRST, r.prd_id NULLS FIRST, r.prd_key NULLS FIRST, r.prd_nm NULLS FIRST,
                    r.prd_cost NULLS FIRST, r.prd_line NULLS FIRST, r.prd_end_dt NULLS FIRST) - 1 AS prd_end_dt,
       r.prd_cost AS raw_cost, r.prd_end_dt AS raw_end
FROM crm_prd_info r
