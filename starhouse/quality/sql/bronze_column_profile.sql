SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
    sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count,
    sum(if(trim(cell, ' ') = '', copies, 0))::BIGINT AS blank_count,
    count(cell) AS distinct_count, max(if(cell IS NULL, 0, copies)) AS top_count
FROM (
    SELECT table_name, column_name, cell, count(*) FILTER (counted) AS copies
    FROM raw_cells
    GROUP BY ALL
)
GROUP BY ALL
