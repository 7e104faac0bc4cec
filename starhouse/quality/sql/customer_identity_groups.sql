WITH RECURSIVE links AS (
    SELECT DISTINCT one.cst_id AS id, other.cst_id AS linked_id
    FROM crm_cust_info AS one JOIN crm_cust_info AS other USING (cst_key)
    WHERE trim(cst_key, ' ') <> '' AND one.cst_id <> other.cst_id
),
reach (cst_id, id) AS (
    SELECT DISTINCT cst_id, cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION SELECT cst_id, linked_id FROM reach JOIN links USING (id)
)
SELECT cst_id, min(id) AS group_id, count(*) AS group_size FROM reach GROUP BY cst_id
