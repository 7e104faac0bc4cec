SELECT date_trunc('month', sls_order_dt)::DATE AS sales_month, count(is_merged) AS line_count,
    sum(ifnull(sls_sales, 0))::BIGINT AS total_sales,
    sum(ifnull(sls_quantity, 0))::BIGINT AS total_quantity,
    count(DISTINCT sls_cust_id) AS customer_count,
    sum(ifnull(amount_before, 0))::BIGINT AS sales_before
FROM (
    SELECT true AS is_merged, * FROM merge_sales
    UNION ALL BY NAME SELECT sls_order_dt, sls_sales AS amount_before FROM silver_sales
)
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
