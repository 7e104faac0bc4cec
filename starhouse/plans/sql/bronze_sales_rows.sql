SELECT cells[1] AS sls_ord_num, cells[2] AS sls_prd_key, cells[3]::BIGINT AS sls_cust_id,
    cells[4]::INTEGER AS sls_order_dt, cells[5]::INTEGER AS sls_ship_dt,
    cells[6]::INTEGER AS sls_due_dt, cells[7]::INTEGER AS sls_sales,
    cells[8]::INTEGER AS sls_quantity, cells[9]::INTEGER AS sls_price
FROM judged_lines
WHERE target_table = 'crm_sales_details' AND reason IS NULL
