SELECT cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'m': 'Male', 'f': 'Female'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date, arrived_at,
    records.cst_marital_status AS raw_marital_status, records.cst_gndr AS raw_gndr
FROM (SELECT * FROM crm_cust_info UNION ALL BY NAME SELECT * FROM crm_cust_delta) AS records
