SELECT
    CASE WHEN raw.sls_sales <> sls_sales THEN 'replaced'
        WHEN raw.sls_sales IS NULL AND sls_sales IS NOT NULL THEN 'filled'
        WHEN raw.sls_sales IS NOT NULL AND sls_sales IS NULL THEN 'nulled'
        ELSE 'kept' END AS amount_change,
    CASE WHEN raw.sls_price <> sls_price THEN 'replaced'
        WHEN raw.sls_price IS NULL AND sls_price IS NOT NULL THEN 'filled'
        WHEN raw.sls_price IS NOT NULL AND sls_price IS NULL THEN 'nulled'
        ELSE 'kept' END AS price_change,
    count(*) AS line_count, sum(ifnull(raw.sls_sales, 0))::BIGINT AS raw_sales,
    sum(ifnull(sls_sales, 0))::BIGINT AS clean_sales
FROM repaired_lines
WHERE arrived_at IS NULL
GROUP BY ALL
