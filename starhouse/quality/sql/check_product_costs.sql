SELECT prd_id, raw_key, raw_cost, prd_cost AS clean_cost, prd_cost < 0 AS still_invalid
FROM product_histories
WHERE NOT is_merged AND ifnull(raw_cost, -1) < 0
