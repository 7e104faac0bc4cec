SELECT prd_id, raw_key, prd_start_dt AS start_date, raw_end::DATE AS delivered_end,
    prd_end_dt AS derived_end,
    delivered_end IS DISTINCT FROM derived_end AS ends_differ,
    ifnull(delivered_end < start_date, false) AS delivered_before_start,
    ifnull(derived_end < start_date, false) AS derived_before_start
FROM product_histories
WHERE NOT is_merged AND (ends_differ OR delivered_before_start OR derived_before_start)
