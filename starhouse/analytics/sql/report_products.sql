SELECT product_key, product_number, product_name, category, subcategory, cost,
    CASE WHEN total_sales < 10000 THEN 'Low' WHEN total_sales <= 50000 THEN 'Mid'
        ELSE 'High' END AS tier,
    order_count, customer_count, total_sales, total_quantity, last_sale_date, lifespan_months,
    date_diff('month', last_sale_date, DATE '2026-01-01')::INTEGER AS recency_months,
    avg_selling_price,
    total_sales / if(lifespan_months = 0, 1, lifespan_months) AS avg_monthly_revenue
FROM (
    SELECT product_key, product_number, product_name, category, subcategory, cost,
        count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count,
        sum(ifnull(sales_amount, 0))::BIGINT AS total_sales,
        sum(ifnull(quantity, 0))::BIGINT AS total_quantity, max(sales_date) AS last_sale_date,
        date_diff('month', min(sales_date), max(sales_date))::INTEGER AS lifespan_months,
        avg(sales_amount / nullif(quantity, 0)) AS avg_selling_price
    FROM flat_sales
    WHERE product_key IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
