SELECT *, count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, cst_firstname, cst_lastname FROM crm_cust_info
    UNION ALL BY NAME SELECT 'silver' AS layer, cst_firstname, cst_lastname FROM silver_customers
    UNION ALL BY NAME SELECT 'bronze' AS layer, prd_nm FROM crm_prd_info
    UNION ALL BY NAME SELECT 'silver' AS layer, prd_nm FROM silver_products
    UNION ALL BY NAME SELECT 'bronze' AS layer, * EXCLUDE (id) FROM erp_px_cat_g1v2
    UNION ALL BY NAME SELECT 'silver' AS layer, * EXCLUDE (id) FROM silver_categories
) UNPIVOT (text_value FOR column_name IN (COLUMNS(* EXCLUDE (layer))))
WHERE regexp_matches(text_value, '^ | $')
GROUP BY ALL
