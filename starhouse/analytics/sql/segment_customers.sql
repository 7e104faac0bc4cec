SELECT segment, count(*) AS customer_count, sum(total_sales)::BIGINT AS total_sales
FROM report_customers
GROUP BY ALL
