SELECT date_trunc('month', day)::DATE AS sales_month,
    count(bronze) AS bronze_lines, ifnull(sum(bronze), 0)::BIGINT AS bronze_amount,
    count(silver) AS silver_lines, ifnull(sum(silver), 0)::BIGINT AS silver_amount,
    count(gold) AS gold_lines, ifnull(sum(gold), 0)::BIGINT AS gold_amount,
    sum(if(is_linked, gold, 0))::BIGINT AS linked_amount
FROM (
    SELECT sls_order_dt AS day, ifnull(raw.sls_sales, 0) AS bronze, ifnull(sls_sales, 0) AS silver
    FROM repaired_lines
    WHERE arrived_at IS NULL
    UNION ALL BY NAME
    SELECT sales_date AS day, ifnull(sales_amount, 0) AS gold,
        customer_key IS NOT NULL AND product_key IS NOT NULL AS is_linked
    FROM fact_sales
)
GROUP BY ALL
