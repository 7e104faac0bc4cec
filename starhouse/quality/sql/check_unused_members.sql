WITH current_products AS (FROM silver_products WHERE prd_end_dt IS NULL)
SELECT DISTINCT *
FROM (
    SELECT 'customer', cst_id::VARCHAR
    FROM silver_customers ANTI JOIN silver_sales ON cst_id = sls_cust_id
    UNION ALL SELECT 'product', prd_key
    FROM current_products ANTI JOIN silver_sales ON prd_key = sls_prd_key
    UNION ALL SELECT 'category', id
    FROM silver_categories ANTI JOIN current_products ON id = cat_id
) AS unused (member_type, member_value)
WHERE member_value IS NOT NULL
