SELECT cst_gndr AS crm_gender, gen AS erp_gender,
    if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS resolved_gender,
    concat(cst_gndr, gen) IN ('MaleFemale', 'FemaleMale') AS is_conflict, count(*) AS pair_count
FROM silver_customers LEFT JOIN silver_demographics ON cid = cst_key
GROUP BY ALL
