SELECT sls_ord_num, sls_prd_key, count(*) AS line_count, count(DISTINCT raw) AS version_count,
    sum(ifnull(sls_sales, 0))::BIGINT AS total_sales
FROM repaired_lines
WHERE arrived_at IS NULL AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
