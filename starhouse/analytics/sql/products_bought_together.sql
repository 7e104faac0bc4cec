WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details)
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT *,
    pair_orders * (SELECT count(DISTINCT sls_ord_num) FROM items) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM items AS a JOIN items AS b USING (sls_ord_num)
    WHERE a.sls_prd_key < b.sls_prd_key
    GROUP BY ALL
)
WHERE pair_orders >= 3
