SELECT grouping(sales_year) = 0 AS by_year, grouping(country) = 0 AS by_country,
    grouping(category) = 0 AS by_category, sales_year, country, category, count(*) AS line_count,
    count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
    sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
    sum(ifnull(quantity, 0))::BIGINT AS total_quantity
FROM (SELECT *, year(sales_date)::INTEGER AS sales_year FROM flat_sales)
GROUP BY CUBE (sales_year, country, category)
HAVING count(*) > 0
