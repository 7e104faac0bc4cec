SELECT *, (sum(total_sales) OVER ())::BIGINT AS overall_sales,
    100 * total_sales::DOUBLE / nullif(overall_sales, 0) AS share_percent
FROM (
    SELECT category, sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM flat_sales
    GROUP BY ALL
)
