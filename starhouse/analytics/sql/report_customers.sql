SELECT customer_key, customer_number, first_name, last_name, age,
    CASE WHEN age >= 50 THEN '50 and above' WHEN age >= 40 THEN '40-49'
        WHEN age >= 30 THEN '30-39' WHEN age < 30 THEN 'under 30' ELSE 'n/a' END AS age_group,
    if(lifespan_months >= 12, if(total_sales > 5000, 'VIP', 'Regular'), 'New') AS segment,
    order_count, product_count, total_sales, total_quantity, last_order_date, lifespan_months,
    date_diff('month', last_order_date, DATE '2026-01-01')::INTEGER AS recency_months,
    total_sales / nullif(order_count, 0) AS avg_order_value,
    total_sales / if(lifespan_months = 0, 1, lifespan_months) AS avg_monthly_spend
FROM (
    SELECT customer_key, customer_number, first_name, last_name,
        year(age(TIMESTAMP '2026-01-01', birthdate::TIMESTAMP))::INTEGER AS age,
        count(DISTINCT order_number) AS order_count, count(DISTINCT product_key) AS product_count,
        sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
        sum(ifnull(quantity, 0))::BIGINT AS total_quantity, max(sales_date) AS last_order_date,
        date_diff('month', min(sales_date), max(sales_date))::INTEGER AS lifespan_months
    FROM flat_sales
    WHERE customer_key IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
