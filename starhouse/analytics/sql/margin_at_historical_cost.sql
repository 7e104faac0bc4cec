WITH versions AS (
    SELECT sls_prd_key, sls_order_dt, prd_id, prd_cost
    FROM (SELECT DISTINCT sls_prd_key, sls_order_dt FROM silver_sales)
    JOIN silver_products ON prd_key = sls_prd_key
    WHERE sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, sls_order_dt)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sls_prd_key, sls_order_dt
        ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
    )
)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_cost,
    sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM silver_sales LEFT JOIN versions USING (sls_prd_key, sls_order_dt)
