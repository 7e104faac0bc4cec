SELECT regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate > DATE '2026-01-01', NULL, bdate) AS bdate,
    CASE WHEN regexp_full_match(gen, '(?i) *(m|male) *') THEN 'Male'
        WHEN regexp_full_match(gen, '(?i) *(f|female) *') THEN 'Female' ELSE 'n/a' END AS gen,
    people.bdate AS raw_bdate, people.gen AS raw_gen
FROM erp_cust_az12 AS people
