-- Every data line of the extracts, with its fields and the reason to reject it, if any.
WITH layouts (target_table, names, types) AS (
    VALUES
        ('crm_cust_info',
            ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status',
                'cst_gndr', 'cst_create_date'],
            ['bigint', 'text', 'text', 'text', 'text', 'text', 'date']),
        ('crm_prd_info',
            ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'],
            ['bigint', 'text', 'text', 'int', 'text', 'timestamp', 'timestamp']),
        ('crm_sales_details',
            ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt',
                'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price'],
            ['text', 'text', 'bigint', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('erp_loc_a101', ['cid', 'cntry'], ['text', 'text']),
        ('erp_cust_az12', ['cid', 'bdate', 'gen'], ['text', 'date', 'text']),
        ('erp_px_cat_g1v2',
            ['id', 'cat', 'subcat', 'maintenance'],
            ['text', 'text', 'text', 'text'])
),
split AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM extract_lines JOIN layouts USING (target_table)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
checked AS (
    SELECT *,
        list_transform(fields, lambda field, i: field = '' OR ifnull(
            CASE types[i]
                WHEN 'text' THEN true
                WHEN 'int' THEN regexp_full_match(field, '[+-]?[0-9]+')
                    AND try_cast(field AS INTEGER) IS NOT NULL
                WHEN 'bigint' THEN regexp_full_match(field, '[+-]?[0-9]+')
                    AND try_cast(field AS BIGINT) IS NOT NULL
                ELSE (length(field) = 10 AND try_cast(field AS DATE)::VARCHAR = field)
                    OR (types[i] = 'timestamp' AND length(field) = 19
                        AND try_cast(field AS TIMESTAMP)::VARCHAR = field)
            END,
            false
        )) AS converts
    FROM split
)
SELECT target_table, file_name, line_text, len(fields)::INTEGER AS field_count,
    CASE WHEN field_count < len(names) THEN 'too_few_fields'
        WHEN field_count > len(names) THEN 'too_many_fields'
        WHEN list_contains(converts, false) THEN 'bad_value' END AS reason,
    if(reason = 'bad_value', names[list_position(converts, false)], NULL) AS bad_column,
    list_transform(fields, lambda field: nullif(field, '')) AS cells
FROM checked
