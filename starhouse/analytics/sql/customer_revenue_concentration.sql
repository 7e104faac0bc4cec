SELECT *, row_number() OVER ranking AS sales_rank,
    (sum(total_sales) OVER ranking)::BIGINT AS cumulative_sales,
    100 * cumulative_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0) AS cumulative_percent
FROM (
    SELECT customer_key, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY total_sales DESC, customer_key)
