SELECT gen AS stored_label,
    coalesce(
        MAP {'m': 'Male', 'male': 'Male', 'f': 'Female', 'female': 'Female'}[lower(trim(gen, ' '))],
        'n/a'
    ) AS recleaned_label,
    stored_label IS NOT DISTINCT FROM recleaned_label AS is_stable,
    count(*) AS row_count
FROM silver_demographics
GROUP BY gen
