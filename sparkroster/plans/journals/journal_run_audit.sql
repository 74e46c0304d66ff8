WITH firsts AS (
    SELECT run_id, operation, min(line_no) AS line_no
    FROM entries WHERE status = 'success' GROUP BY ALL
),
counts AS (
    SELECT run_id, map(list(operation || '.' || detail), list(amount::HUGEINT)) AS count_of
    FROM firsts JOIN entry_counts USING (run_id, line_no) GROUP BY run_id
),
figures AS (
    SELECT run_id,
           count_of['read_input_data.records'] AS records,
           count_of['data_quality_checks.original_count'] AS original,
           count_of['data_quality_checks.cleaned_count'] AS cleaned,
           count_of['data_quality_checks.removed_count'] AS removed,
           count_of['complex_transformations.records_flattened'] AS flattened
    FROM counts
),
runs AS (
    SELECT run_id, count(logged_at) AS entry_count, count(*) - count(logged_at) AS bad_line_count,
           CASE WHEN bool_or(status = 'failed') THEN 'failed'
                WHEN bool_or(operation = 'save_outputs' AND status = 'success') THEN 'complete'
                ELSE 'unfinished' END AS outcome
    FROM journal_documents LEFT JOIN entries USING (run_id, line_no) GROUP BY run_id
)
SELECT runs.*,
       CASE WHEN records + original + cleaned + removed + flattened IS NOT NULL
            THEN records = original AND original = cleaned + removed AND flattened = cleaned
       END AS counts_agree
FROM runs LEFT JOIN figures USING (run_id)
