SELECT *, count(*) AS row_count
FROM (
    SELECT 'cst_marital_status', raw_marital_status, cst_marital_status
    FROM tidied_customers WHERE arrived_at IS NULL
    UNION ALL SELECT 'cst_gndr', raw_gndr, cst_gndr FROM tidied_customers WHERE arrived_at IS NULL
    UNION ALL SELECT 'prd_line', raw_line, prd_line FROM product_histories WHERE NOT is_merged
    UNION ALL SELECT 'gen', raw_gen, gen FROM tidied_demographics
    UNION ALL SELECT 'cntry', raw_cntry, cntry FROM tidied_locations
) AS codes (column_name, raw_value, clean_value)
GROUP BY ALL
