SELECT column_name, raw_value,
    CASE WHEN raw_value <= 0 THEN 'not_positive'
        WHEN length(raw_value::VARCHAR) <> 8 THEN 'wrong_length'
        WHEN raw_value NOT BETWEEN 19000101 AND 20500101 THEN 'out_of_range'
        WHEN try_strptime(raw_value::VARCHAR, '%Y%m%d') IS NULL THEN 'no_such_day' END AS problem,
    count(*) AS row_count
FROM crm_sales_details
UNPIVOT (raw_value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE problem IS NOT NULL
GROUP BY ALL
