SELECT customer_number, count(crm) AS crm_rows, count(demographic) AS demographic_rows,
    count(location) AS location_rows
FROM (
    SELECT cst_key AS customer_number, 1 AS crm FROM silver_customers
    UNION ALL BY NAME SELECT cid AS customer_number, 1 AS demographic FROM silver_demographics
    UNION ALL BY NAME SELECT cid AS customer_number, 1 AS location FROM silver_locations
)
WHERE customer_number IS NOT NULL
GROUP BY customer_number
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
