SELECT
    CASE WHEN cost >= 1000 THEN '1000 and above' WHEN cost >= 500 THEN '500-999'
        WHEN cost >= 100 THEN '100-499' ELSE 'below 100' END AS cost_range,
    count(*) AS product_count, avg(cost) AS avg_cost
FROM dim_products
GROUP BY ALL
