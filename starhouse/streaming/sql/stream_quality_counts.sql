SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS line_count,
    count(*) - count(sls_order_dt) AS bad_order_dates,
    count(*) FILTER (
        least(ifnull(raw.sls_sales, 0), ifnull(sls_quantity, 0), ifnull(raw.sls_price, 0)) <= 0
            OR raw.sls_sales <> sls_quantity::BIGINT * raw.sls_price
    ) AS bad_amounts,
    count(*) FILTER (sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL)
        AS missing_keys,
    count(*) FILTER (arrived_at::DATE - sls_order_dt > 7) AS late_lines
FROM repaired_lines
WHERE arrived_at IS NOT NULL
GROUP BY ALL
