WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, sales_date)::INTEGER AS months_since,
        count(DISTINCT customer_key) AS active_customers,
        sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM (
        SELECT *,
            date_trunc('month', min(sales_date) OVER (PARTITION BY customer_key))::DATE
                AS cohort_month
        FROM fact_sales
        WHERE customer_key IS NOT NULL AND sales_date IS NOT NULL
    )
    GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers, cohort_size,
    active_customers / cohort_size AS retention, total_sales
FROM cells
JOIN (SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE months_since = 0)
    USING (cohort_month)
