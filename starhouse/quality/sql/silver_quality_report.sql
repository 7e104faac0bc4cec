SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'customer_id', count(*) FROM (
        FROM silver_customers QUALIFY cst_id IS NULL OR count(*) OVER (PARTITION BY cst_id) > 1
    )
    UNION ALL SELECT 'product_id', count(*) FROM (
        FROM silver_products QUALIFY prd_id IS NULL OR count(*) OVER (PARTITION BY prd_id) > 1
    )
    UNION ALL SELECT 'first_name_spaces', count(*) FROM silver_customers
    WHERE regexp_matches(cst_firstname, '^ | $')
    UNION ALL SELECT 'product_name_spaces', count(*) FROM silver_products
    WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 'category_spaces', count(*) FROM silver_categories
    WHERE regexp_matches(cat, '^ | $') OR regexp_matches(subcat, '^ | $')
        OR regexp_matches(maintenance, '^ | $')
    UNION ALL SELECT 'product_cost', count(*) FROM silver_products WHERE ifnull(prd_cost, -1) < 0
    UNION ALL SELECT 'product_date_order', count(*) FROM silver_products
    WHERE prd_end_dt < prd_start_dt
    UNION ALL SELECT 'order_date_range', count(*) FROM silver_sales
    WHERE sls_order_dt NOT BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'
    UNION ALL SELECT 'sales_date_order', count(*) FROM check_sales_date_order
    UNION ALL SELECT 'sales_consistency', ifnull(sum(line_count), 0)::BIGINT
    FROM check_sales_consistency WHERE layer = 'silver'
    UNION ALL SELECT 'birthdate_range', count(*) FROM silver_demographics
    WHERE bdate NOT BETWEEN DATE '1900-01-01' AND DATE '2026-01-01'
    UNION ALL SELECT 'marital_domain', count(*) FROM silver_customers
    WHERE cst_marital_status NOT IN ('Single', 'Married', 'n/a')
    UNION ALL SELECT 'product_line_domain', count(*) FROM silver_products
    WHERE prd_line NOT IN ('Mountain', 'Road', 'Other Sales', 'Touring', 'n/a')
    UNION ALL SELECT 'erp_gender_domain', count(*) FROM silver_demographics
    WHERE gen NOT IN ('Male', 'Female', 'n/a')
    UNION ALL SELECT 'maintenance_domain', count(*) FROM silver_categories
    WHERE ifnull(maintenance, '') NOT IN ('Yes', 'No')
) AS checks (check_name, violations)
