WITH judged AS (
    SELECT *,
        CASE WHEN count(*) OVER later = 0 THEN prd_end_dt IS NOT NULL
            ELSE ifnull(prd_end_dt != min(prd_start_dt) OVER later - 1, true) END AS is_broken
    FROM silver_products
    WINDOW later AS (
        PARTITION BY cat_id, prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_end_dt NULLS LAST, prd_id NULLS FIRST
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT cat_id, prd_key, count(*) AS version_count, min(prd_start_dt) AS first_start,
    count(*) FILTER (prd_end_dt IS NULL) AS open_versions,
    count(*) FILTER (prd_end_dt < prd_start_dt) AS void_versions,
    count(*) FILTER (is_broken) AS broken_links
FROM judged
GROUP BY cat_id, prd_key
