WITH purchases AS (
    SELECT customer_key, sales_date, year(sales_date)::INTEGER AS bought_in,
        ifnull(sales_amount, 0) AS amount
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND sales_date IS NOT NULL
),
states AS (
    SELECT customer_key, sales_year,
        date_diff('month', min(sales_date), max(sales_date) FILTER (bought_in < sales_year))
            AS months_before,
        sum(amount) FILTER (bought_in < sales_year) AS spend_before,
        date_diff('month', min(sales_date), max(sales_date)) AS months_after,
        sum(amount) AS spend_after
    FROM (SELECT DISTINCT customer_key, bought_in AS sales_year FROM purchases)
    JOIN purchases USING (customer_key)
    WHERE bought_in <= sales_year
    GROUP BY customer_key, sales_year
)
SELECT sales_year,
    CASE WHEN months_before IS NULL THEN 'None' WHEN months_before < 12 THEN 'New'
        ELSE if(spend_before > 5000, 'VIP', 'Regular') END AS from_segment,
    if(months_after < 12, 'New', if(spend_after > 5000, 'VIP', 'Regular')) AS to_segment,
    count(*) AS customer_count, sum(spend_after - ifnull(spend_before, 0))::BIGINT AS total_sales
FROM states
GROUP BY ALL
