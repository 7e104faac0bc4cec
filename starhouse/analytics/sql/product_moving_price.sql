SELECT DISTINCT product_key, sales_date,
    (sum(ifnull(sales_amount, 0)) OVER (PARTITION BY product_key, sales_date))::BIGINT
        AS daily_sales,
    (sum(ifnull(sales_amount, 0)) OVER (PARTITION BY product_key ORDER BY sales_date))::BIGINT
        AS running_sales,
    avg(price) OVER (
        PARTITION BY product_key ORDER BY sales_date
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
    ) AS moving_avg_price
FROM fact_sales
WHERE product_key IS NOT NULL AND sales_date IS NOT NULL
