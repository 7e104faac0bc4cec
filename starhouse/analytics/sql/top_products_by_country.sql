SELECT country, sales_year,
    (
        row_number() OVER (PARTITION BY country, sales_year ORDER BY total_sales DESC, product_key)
    )::INTEGER AS sales_rank,
    product_key, product_name, total_sales,
    100 * total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY country, sales_year), 0)
        AS share_percent
FROM (
    SELECT country, year(sales_date)::INTEGER AS sales_year, product_key, product_name,
        sum(ifnull(sales_amount, 0))::BIGINT AS total_sales
    FROM flat_sales
    WHERE product_key IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY sales_rank <= 10
