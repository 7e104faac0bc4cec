SELECT year(sales_date)::INTEGER AS sales_year, count(*) AS line_count,
    sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
    count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_number) AS product_count
FROM flat_sales
GROUP BY ALL
