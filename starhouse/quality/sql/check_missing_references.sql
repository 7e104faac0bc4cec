WITH current_products AS (FROM silver_products WHERE prd_end_dt IS NULL)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'sales_customer', sls_cust_id::VARCHAR
    FROM silver_sales ANTI JOIN silver_customers ON cst_id = sls_cust_id
    UNION ALL SELECT 'sales_product', sls_prd_key
    FROM silver_sales ANTI JOIN current_products ON prd_key = sls_prd_key
    UNION ALL SELECT 'product_category', cat_id
    FROM current_products ANTI JOIN silver_categories ON id = cat_id
) AS missing (relation, missing_value)
GROUP BY ALL
