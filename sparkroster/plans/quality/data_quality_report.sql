SELECT count(*) AS original_count,
       count(*) FILTER (is_clean) AS cleaned_count,
       count(*) FILTER (NOT is_clean) AS removed_count,
       avg((id IS NULL)::INT) AS null_fraction_id,
       avg((name IS NULL)::INT) AS null_fraction_name,
       avg((age IS NULL)::INT) AS null_fraction_age,
       avg((salary IS NULL)::INT) AS null_fraction_salary,
       count(*) FILTER (isnan(salary)) AS nan_salary_count
FROM raw
