-- Every cell of the six source tables as text, and one that isn't counted for every column.
SELECT 'crm_cust_info' AS table_name, *
FROM (
    SELECT true AS counted, COLUMNS(*)::VARCHAR FROM crm_cust_info
    UNION ALL BY NAME SELECT false AS counted
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
UNION ALL
SELECT 'crm_prd_info' AS table_name, *
FROM (
    SELECT true AS counted, COLUMNS(*)::VARCHAR FROM crm_prd_info
    UNION ALL BY NAME SELECT false AS counted
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
UNION ALL
SELECT 'crm_sales_details' AS table_name, *
FROM (
    SELECT true AS counted, COLUMNS(*)::VARCHAR FROM crm_sales_details
    UNION ALL BY NAME SELECT false AS counted
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
UNION ALL
SELECT 'erp_cust_az12' AS table_name, *
FROM (
    SELECT true AS counted, COLUMNS(*)::VARCHAR FROM erp_cust_az12
    UNION ALL BY NAME SELECT false AS counted
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
UNION ALL
SELECT 'erp_loc_a101' AS table_name, *
FROM (
    SELECT true AS counted, COLUMNS(*)::VARCHAR FROM erp_loc_a101
    UNION ALL BY NAME SELECT false AS counted
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, *
FROM (
    SELECT true AS counted, COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2
    UNION ALL BY NAME SELECT false AS counted
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
