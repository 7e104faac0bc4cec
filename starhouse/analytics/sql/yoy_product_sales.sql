SELECT *, avg(total_sales) OVER (PARTITION BY product_key) AS avg_sales,
    total_sales - avg_sales AS diff_from_avg,
    ['Below', 'Avg', 'Above'][sign(diff_from_avg) + 2] AS avg_change,
    lag(sales_year) OVER by_year AS prior_year, lag(total_sales) OVER by_year AS prior_sales,
    total_sales - prior_sales AS diff_from_prior,
    ['Decrease', 'No change', 'Increase'][sign(diff_from_prior) + 2] AS prior_change
FROM (
    SELECT product_key, year(sales_date)::INTEGER AS sales_year, product_name,
        sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM flat_sales
    WHERE product_key IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
WINDOW by_year AS (PARTITION BY product_key ORDER BY sales_year)
