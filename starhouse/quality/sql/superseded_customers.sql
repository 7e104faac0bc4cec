SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
    if(cst_id IS NULL, NULL, first(cst_create_date) OVER ranking) AS kept_create_date,
    CASE WHEN cst_id IS NULL THEN 'null_id'
        WHEN cst_create_date IS DISTINCT FROM kept_create_date THEN 'older' ELSE 'tie' END AS reason
FROM tidied_customers
WHERE arrived_at IS NULL
WINDOW ranking AS (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
        cst_lastname NULLS FIRST, cst_marital_status, cst_gndr
)
QUALIFY cst_id IS NULL OR row_number() OVER ranking > 1
