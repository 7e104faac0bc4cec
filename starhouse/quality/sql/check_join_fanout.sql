WITH repeated AS (
    SELECT *, count(*) AS dimension_rows
    FROM (
        SELECT 'dim_customers', customer_id::VARCHAR FROM dim_customers
        UNION ALL SELECT 'dim_products', product_number FROM dim_products
    ) AS members (dimension_name, business_key)
    GROUP BY ALL
    HAVING count(business_key) > 1
),
lines (dimension_name, business_key, amount) AS (
    SELECT 'dim_customers', sls_cust_id::VARCHAR, ifnull(sls_sales, 0) FROM silver_sales
    UNION ALL SELECT 'dim_products', sls_prd_key, ifnull(sls_sales, 0) FROM silver_sales
)
SELECT dimension_name, business_key, dimension_rows, count(amount) AS sales_lines,
    count(amount) * (dimension_rows - 1) AS extra_lines,
    ifnull(sum(amount), 0)::BIGINT * (dimension_rows - 1) AS extra_sales
FROM repeated LEFT JOIN lines USING (dimension_name, business_key)
GROUP BY dimension_name, business_key, dimension_rows
