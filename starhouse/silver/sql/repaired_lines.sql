-- Every line of the first delivery and, with arrived_at, of the delta, beside its raw values.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    if(
        COLUMNS('_dt$') BETWEEN 10000000 AND 99999999,
        try_strptime(COLUMNS('_dt$')::VARCHAR, '%Y%m%d')::DATE,
        NULL
    ),
    if(ifnull(sls_sales, 0) <= 0 OR sls_sales <> expected, expected, sls_sales) AS sls_sales,
    sls_quantity,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price,
    arrived_at, lines AS raw
FROM (
    SELECT *, sls_quantity * abs(sls_price::BIGINT) AS expected
    FROM (SELECT * FROM crm_sales_details UNION ALL BY NAME SELECT * FROM crm_sales_delta)
) AS lines
