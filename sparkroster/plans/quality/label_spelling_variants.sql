WITH labels AS (
    SELECT 'department' AS field_name, department AS spelling FROM raw
    UNION ALL SELECT 'location', location FROM raw
    UNION ALL SELECT 'city', address.city FROM raw
    UNION ALL SELECT 'skill', unnest(skills) FROM raw
)
SELECT field_name, spelling, count(*) AS spelling_count,
       first(spelling) OVER commonest AS usual_spelling,
       first(count(*)) OVER commonest AS usual_count
FROM labels WHERE spelling IS NOT NULL GROUP BY field_name, spelling
WINDOW commonest AS (
    PARTITION BY field_name, lower(nfc_normalize(trim(spelling, ' ')))
    ORDER BY count(*) DESC, spelling)
QUALIFY spelling <> usual_spelling
