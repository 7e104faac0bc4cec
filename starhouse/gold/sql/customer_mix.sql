SELECT country, gender, marital_status,
    count(DISTINCT dim_customers.customer_key) AS customer_count,
    count(DISTINCT fact_sales.customer_key) AS buyer_count,
    count(DISTINCT order_number) AS order_count,
    sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
FROM dim_customers LEFT JOIN fact_sales ON fact_sales.customer_key = dim_customers.customer_key
GROUP BY ALL
