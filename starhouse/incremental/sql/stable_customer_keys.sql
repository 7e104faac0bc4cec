SELECT customer_id,
    row_number() OVER (ORDER BY if(is_new, first_arrival, NULL) NULLS FIRST, customer_id)
        AS stable_key,
    is_new, row_number() OVER (ORDER BY customer_id) AS renumbered_key
FROM (
    SELECT cst_id AS customer_id, count(arrived_at) = count(*) AS is_new,
        min(arrived_at) AS first_arrival
    FROM tidied_customers
    WHERE cst_id IS NOT NULL
    GROUP BY ALL
)
