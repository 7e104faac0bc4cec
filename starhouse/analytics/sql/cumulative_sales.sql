SELECT sales_month, total_sales,
    (sum(total_sales) OVER (ORDER BY sales_month))::BIGINT AS running_sales, avg_price,
    avg(avg_price) OVER (ORDER BY sales_month) AS moving_avg_price
FROM (
    SELECT date_trunc('month', sales_date)::DATE AS sales_month,
        sum(ifnull(sales_amount, 0))::BIGINT AS total_sales, avg(price) AS avg_price
    FROM fact_sales
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
)
