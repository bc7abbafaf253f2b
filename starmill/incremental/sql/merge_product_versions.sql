WITH latest AS (
    SELECT * EXCLUDE (delivered_at)
    FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_id
        ORDER BY delivered_at DESC, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
                 prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST) = 1
), merged AS (
    SELECT *, if(EXISTS (FROM crm_prd_info p WHERE p.prd_id = latest.prd_id), 'updated', 'inserted') AS action
    FROM latest
    UNION ALL
    SELECT *, 'kept' FROM crm_prd_info ANTI JOIN latest USING (prd_id)
)
SELECT prd_id, replace(r.prd_key[1:5], '-', '_') AS cat_id, r.prd_key[7:] AS prd_key, prd_nm,
       coalesce(r.prd_cost, 0) AS prd_cost,
       coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(r.prd_line, ' '))],
                'n/a') AS prd_line,
       r.prd_start_dt::DATE AS prd_start_dt,
       lead(r.prd_start_dt::DATE) OVER (
           PARTITION BY upper(rtrim(r.prd_key, ' '))
           ORDER BY r.prd_start_dt NULLS FIRST, r.prd_id NULLS FIRST, r.prd_key NULLS FIRST, r.prd_nm NULLS FIRST,
                    r.prd_cost NULLS FIRST, r.prd_line NULLS FIRST, r.prd_end_dt NULLS FIRST) - 1 AS prd_end_dt,
       action
FROM merged r
