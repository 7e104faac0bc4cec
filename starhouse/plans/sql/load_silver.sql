WITH stored (table_name, nulls) AS (
    SELECT 'crm_cust_info', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM silver_customers)
    UNION ALL SELECT 'crm_prd_info', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM silver_products)
    UNION ALL SELECT 'crm_sales_details', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM silver_sales)
    UNION ALL SELECT 'erp_cust_az12', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM silver_demographics)
    UNION ALL SELECT 'erp_loc_a101', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM silver_locations)
    UNION ALL SELECT 'erp_px_cat_g1v2', list_value(*COLUMNS(*))
    FROM (SELECT COLUMNS(*) IS NULL FROM silver_categories)
)
SELECT table_name, row_count AS rows_read, count(nulls) AS rows_written,
    ifnull(sum(list_sum(nulls::INTEGER[])), 0)::BIGINT AS null_values
FROM source_sizes LEFT JOIN stored USING (table_name)
GROUP BY ALL
