SELECT target_table, file_name, count(*) - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected
FROM judged_lines
GROUP BY ALL
