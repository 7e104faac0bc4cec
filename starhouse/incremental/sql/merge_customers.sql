WITH merged AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
        cst_create_date
    FROM tidied_customers
    WHERE cst_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
            cst_lastname NULLS FIRST, cst_marital_status, cst_gndr
    )
)
SELECT *, 'unchanged' AS change_type FROM (FROM merged INTERSECT FROM silver_customers)
UNION ALL
SELECT *, if(cst_id IN (SELECT cst_id FROM silver_customers), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM silver_customers)
