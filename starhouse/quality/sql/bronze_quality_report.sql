WITH verdicts (check_name, offends) AS (
    SELECT 'customer_id', cst_id IS NULL OR count(*) OVER (PARTITION BY cst_id) > 1
    FROM crm_cust_info
    UNION ALL SELECT 'product_id', prd_id IS NULL OR count(*) OVER (PARTITION BY prd_id) > 1
    FROM crm_prd_info
)
SELECT check_name, rows_checked, violations
FROM (
    SELECT 'customer_id', count(*), count(*) FILTER (offends) FROM verdicts
    WHERE check_name = 'customer_id'
    UNION ALL SELECT 'product_id', count(*), count(*) FILTER (offends) FROM verdicts
    WHERE check_name = 'product_id'
    UNION ALL SELECT 'first_name_spaces', count(*),
        count(*) FILTER (regexp_matches(cst_firstname, '^ | $'))
    FROM crm_cust_info
    UNION ALL SELECT 'product_name_spaces', count(*),
        count(*) FILTER (regexp_matches(prd_nm, '^ | $'))
    FROM crm_prd_info
    UNION ALL SELECT 'category_spaces', count(*),
        count(*) FILTER (
            regexp_matches(cat, '^ | $') OR regexp_matches(subcat, '^ | $')
                OR regexp_matches(maintenance, '^ | $')
        )
    FROM erp_px_cat_g1v2
    UNION ALL SELECT 'product_cost', count(*), count(*) FILTER (ifnull(prd_cost, -1) < 0)
    FROM crm_prd_info
    UNION ALL SELECT 'product_date_order', count(*), count(*) FILTER (prd_end_dt < prd_start_dt)
    FROM crm_prd_info
    UNION ALL SELECT 'order_date_range', count(*),
        count(*) FILTER (sls_order_dt NOT BETWEEN 19000101 AND 20500101)
    FROM crm_sales_details
    UNION ALL SELECT 'sales_date_order', count(*),
        count(*) FILTER (sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt)
    FROM crm_sales_details
    UNION ALL SELECT 'sales_consistency', count(*),
        (
            SELECT ifnull(sum(line_count), 0)::BIGINT
            FROM check_sales_consistency
            WHERE layer = 'bronze'
        )
    FROM crm_sales_details
    UNION ALL SELECT 'birthdate_range', count(*),
        count(*) FILTER (bdate NOT BETWEEN DATE '1900-01-01' AND DATE '2026-01-01')
    FROM erp_cust_az12
    UNION ALL SELECT 'marital_domain', count(*), count(*) FILTER (cst_marital_status = 'n/a')
    FROM tidied_customers WHERE arrived_at IS NULL
    UNION ALL SELECT 'product_line_domain', count(*), count(*) FILTER (prd_line = 'n/a')
    FROM silver_products
    UNION ALL SELECT 'erp_gender_domain', count(*), count(*) FILTER (gen = 'n/a')
    FROM silver_demographics
    UNION ALL SELECT 'maintenance_domain', count(*),
        count(*) FILTER (ifnull(maintenance, '') NOT IN ('Yes', 'No'))
    FROM erp_px_cat_g1v2
) AS checks (check_name, rows_checked, violations)
