SELECT date_trunc('month', sales_date)::DATE AS sales_month,
    sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS customer_count,
    sum(ifnull(quantity, 0))::BIGINT AS total_quantity
FROM fact_sales
WHERE sales_date IS NOT NULL
GROUP BY ALL
