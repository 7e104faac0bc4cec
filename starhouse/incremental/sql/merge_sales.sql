WITH winners AS (
    FROM repaired_lines
    WHERE arrived_at IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sls_ord_num, sls_prd_key
        ORDER BY arrived_at DESC, sls_cust_id NULLS FIRST, raw.sls_order_dt NULLS FIRST,
            raw.sls_ship_dt NULLS FIRST, raw.sls_due_dt NULLS FIRST, raw.sls_sales NULLS FIRST,
            sls_quantity NULLS FIRST, raw.sls_price NULLS FIRST
    )
)
SELECT * EXCLUDE (raw) FROM winners
UNION ALL
SELECT * EXCLUDE (raw)
FROM repaired_lines ANTI JOIN winners USING (sls_ord_num, sls_prd_key)
WHERE arrived_at IS NULL
