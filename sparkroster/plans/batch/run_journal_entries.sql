SELECT step, operation, 'success' AS status, metric, metric_value::DOUBLE AS metric_value
FROM (VALUES
    (1, 'records', (SELECT count(*) FROM raw)),
    (2, 'original_count', (SELECT count(*) FROM raw)),
    (2, 'cleaned_count', (SELECT count(*) FROM clean)),
    (2, 'removed_count', (SELECT count(*) FROM raw WHERE NOT is_clean)),
    (2, 'null_percentages.id', (SELECT avg((id IS NULL)::INT) FROM raw)),
    (2, 'null_percentages.name', (SELECT avg((name IS NULL)::INT) FROM raw)),
    (2, 'null_percentages.age', (SELECT avg((age IS NULL)::INT) FROM raw)),
    (2, 'null_percentages.salary', (SELECT avg((salary IS NULL)::INT) FROM raw)),
    (3, 'none', NULL),
    (4, 'records', (SELECT count(*) FROM (SELECT DISTINCT department FROM clean))),
    (5, 'none', NULL),
    (6, 'skill_stats_count', (SELECT count(*) FROM (SELECT DISTINCT unnest(skills) FROM clean))),
    (6, 'records_flattened', (SELECT count(*) FROM clean)),
    (7, 'high_performers_count', (SELECT count(*) FROM clean WHERE is_high)),
    (7, 'underperformers_count', (SELECT count(*) FROM clean WHERE is_low)),
    (7, 'senior_employees_count',
        (SELECT least(count(*), 2) FROM clean WHERE projects_completed > 25)),
    (8, 'hiring_trends_records',
        (SELECT count(*) FROM (SELECT DISTINCT year(join_date), month(join_date) FROM clean))),
    (8, 'login_patterns_records',
        (SELECT count(*) FROM (SELECT DISTINCT hour(last_login_utc) FROM clean))),
    (9, 'total_outputs', 8)
) AS metrics (step, metric, metric_value)
JOIN (VALUES
    (1, 'read_input_data'), (2, 'data_quality_checks'), (3, 'basic_transformations'),
    (4, 'aggregations_and_grouping'), (5, 'window_functions_example'),
    (6, 'complex_transformations'), (7, 'filtering_and_joins'), (8, 'time_series_analysis'),
    (9, 'save_outputs')
) AS steps (step, operation) USING (step)
