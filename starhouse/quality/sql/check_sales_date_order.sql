SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
    ifnull(sls_order_dt > sls_ship_dt, false) AS after_ship,
    ifnull(sls_order_dt > sls_due_dt, false) AS after_due
FROM silver_sales
WHERE after_ship OR after_due
