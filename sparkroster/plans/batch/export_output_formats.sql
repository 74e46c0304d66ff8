SELECT unnest(['parquet', 'orc', 'json']) AS file_format, *
FROM (
    SELECT count(*) AS row_count,
           sum(salary::DOUBLE) AS total_salary,
           sum(rating)::DECIMAL(20, 2) AS total_rating,
           coalesce(sum(length(name)), 0)::BIGINT AS name_characters,
           coalesce(sum(len(skills)), 0)::BIGINT AS skill_entries,
           count(*) FILTER (skills IS NULL) AS null_skill_lists,
           coalesce(sum(cardinality(metadata)), 0)::BIGINT AS metadata_entries,
           count(address.city) AS city_count,
           max(last_login) AS latest_login
    FROM clean
)
