SELECT run_id, line_no, logged_at IS NOT NULL AS is_entry, logged_at, operation, status,
       amount AS records,
       CASE WHEN json_type(entries.doc, '$.details.error') = 'VARCHAR'
            THEN entries.doc ->> '$.details.error' END AS error_text
FROM journal_documents
LEFT JOIN entries USING (run_id, line_no)
LEFT JOIN (SELECT * FROM entry_counts WHERE detail = 'records') USING (run_id, line_no)
