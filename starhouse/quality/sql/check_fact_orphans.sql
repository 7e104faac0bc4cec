SELECT fact_sales.*,
    CASE WHEN customers.customer_key IS NOT NULL THEN 'product'
        WHEN products.product_key IS NOT NULL THEN 'customer' ELSE 'both' END AS missing_side
FROM fact_sales
LEFT JOIN dim_customers AS customers ON customers.customer_key = fact_sales.customer_key
LEFT JOIN dim_products AS products ON products.product_key = fact_sales.product_key
WHERE customers.customer_key + products.product_key IS NULL
