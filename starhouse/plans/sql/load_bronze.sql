SELECT table_name,
    count(target_table) FILTER (reason IS NULL) AS rows_loaded,
    count(reason) AS rows_rejected
FROM unnest([
    'crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_loc_a101', 'erp_cust_az12',
    'erp_px_cat_g1v2'
]) AS names (table_name)
LEFT JOIN judged_lines ON target_table = table_name
GROUP BY table_name
