-- The cleaned product versions as first delivered and, with is_merged, after the delta.
WITH winners AS (
    SELECT * EXCLUDE (arrived_at)
    FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY prd_id
        ORDER BY arrived_at DESC, prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
            prd_line NULLS FIRST, prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST
    )
),
versions AS (
    SELECT false AS is_merged, * FROM crm_prd_info
    UNION ALL SELECT true, * FROM crm_prd_info ANTI JOIN winners USING (prd_id)
    UNION ALL SELECT true, * FROM winners
),
tidied AS (
    SELECT is_merged, prd_id, prd_nm, prd_key AS raw_key, prd_cost AS raw_cost,
        prd_line AS raw_line, prd_start_dt AS raw_start, prd_end_dt AS raw_end,
        ifnull(prd_cost, 0) AS clean_cost,
        MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'} AS line_names,
        coalesce(line_names[lower(trim(prd_line, ' '))], 'n/a') AS clean_line
    FROM versions
)
SELECT is_merged, raw_key, raw_cost, raw_line, raw_end, prd_id,
    replace(raw_key[:5], '-', '_') AS cat_id, raw_key[7:] AS prd_key, prd_nm,
    clean_cost AS prd_cost, clean_line AS prd_line, raw_start::DATE AS prd_start_dt,
    lead(raw_start::DATE - 1) OVER (
        PARTITION BY is_merged, raw_key
        ORDER BY raw_start NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, clean_cost,
            clean_line, raw_end NULLS FIRST
    ) AS prd_end_dt
FROM tidied
