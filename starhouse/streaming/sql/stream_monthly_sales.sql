SELECT date_trunc('month', sls_order_dt)::DATE AS sales_month, count(*) AS line_count,
    sum(ifnull(sls_sales, 0))::BIGINT AS total_sales,
    sum(ifnull(sls_quantity, 0))::BIGINT AS total_quantity,
    count(DISTINCT sls_cust_id) AS customer_count
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
