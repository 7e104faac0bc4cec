SELECT translate(cid, '-', '') AS cid,
    coalesce(name, nullif(trim(cntry, ' '), ''), 'n/a') AS cntry,
    locations.cntry AS raw_cntry
FROM erp_loc_a101 AS locations
LEFT JOIN (VALUES ('US', 'United States'), ('USA', 'United States'), ('DE', 'Germany'))
    AS countries (code, name) ON code = trim(locations.cntry, ' ')
