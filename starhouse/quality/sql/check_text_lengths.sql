SELECT table_name, column_name, max(length(cell))::INTEGER AS max_length,
    count(*) FILTER (length(cell) > 50) AS too_long
FROM raw_cells
WHERE column_name IN (
    'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'prd_key',
    'prd_nm', 'prd_line', 'sls_ord_num', 'sls_prd_key', 'cid', 'gen', 'cntry', 'id', 'cat',
    'subcat', 'maintenance'
)
GROUP BY ALL
