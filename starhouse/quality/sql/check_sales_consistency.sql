SELECT *, count(*) AS line_count
FROM (
    SELECT 'silver' AS layer, sls_sales, sls_quantity, sls_price FROM silver_sales
    UNION ALL SELECT 'bronze', sls_sales, sls_quantity, sls_price FROM crm_sales_details
)
WHERE least(ifnull(sls_sales, 0), ifnull(sls_quantity, 0), ifnull(sls_price, 0)) <= 0
    OR sls_sales <> sls_quantity * sls_price
GROUP BY ALL
