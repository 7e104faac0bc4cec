SELECT *, row_number() OVER sequence AS order_seq,
    (sum(order_sales) OVER sequence)::BIGINT AS running_sales,
    (order_date - lag(order_date) OVER sequence)::INTEGER AS days_since_previous
FROM (
    SELECT customer_key, order_number, min(sales_date) AS order_date,
        sum(ifnull(sales_amount, 0))::BIGINT AS order_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_number IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
WINDOW sequence AS (PARTITION BY customer_key ORDER BY order_date, order_number)
