SELECT check_name, violations, violations = 0 AS passed
FROM (
    SELECT 'customer_key_unique', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_key HAVING count(customer_key) > 1)
    UNION ALL SELECT 'product_key_unique', count(*)
    FROM (SELECT 1 FROM dim_products GROUP BY product_key HAVING count(product_key) > 1)
    UNION ALL SELECT 'customer_id_unique', count(*)
    FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1)
    UNION ALL SELECT 'product_number_unique', count(*)
    FROM (SELECT 1 FROM dim_products GROUP BY product_number HAVING count(product_number) > 1)
    UNION ALL SELECT 'fact_orphans', count(*) FROM check_fact_orphans
    UNION ALL SELECT 'fact_extra_rows', count(*) - (SELECT count(*) FROM silver_sales)
    FROM fact_sales
) AS checks (check_name, violations)
