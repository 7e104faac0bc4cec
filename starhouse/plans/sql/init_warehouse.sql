SELECT 'bronze' AS layer, table_name AS object_name, 'table' AS object_type,
    "columns" AS column_count, row_count
FROM source_sizes
UNION ALL
SELECT 'silver', table_name, 'table', "columns" + if(table_name = 'crm_prd_info', 2, 1), 0
FROM source_sizes
UNION ALL SELECT 'gold', 'dim_customers', 'view', 10, 0
UNION ALL SELECT 'gold', 'dim_products', 'view', 11, 0
UNION ALL SELECT 'gold', 'fact_sales', 'view', 9, 0
