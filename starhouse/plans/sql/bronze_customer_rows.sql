SELECT cells[1]::BIGINT AS cst_id, cells[2] AS cst_key, cells[3] AS cst_firstname,
    cells[4] AS cst_lastname, cells[5] AS cst_marital_status, cells[6] AS cst_gndr,
    cells[7]::DATE AS cst_create_date
FROM judged_lines
WHERE target_table = 'crm_cust_info' AND reason IS NULL
