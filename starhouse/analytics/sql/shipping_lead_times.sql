SELECT sales_month, country, len(days) AS line_count, list_avg(days) AS avg_days,
    days[(len(days) + 1) // 2] AS median_days, days[(len(days) * 9 + 9) // 10] AS p90_days,
    shipped_after_due
FROM (
    SELECT date_trunc('month', sales_date)::DATE AS sales_month, country,
        list_sort(list((shipping_date - sales_date)::INTEGER)) AS days,
        count(*) FILTER (shipping_date > due_date) AS shipped_after_due
    FROM flat_sales
    WHERE shipping_date >= sales_date
    GROUP BY ALL
)
