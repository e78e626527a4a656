WITH pairs AS (
    SELECT user_id, transaction_id, count(*) - count(text) AS history_rows, count(text) AS archive_rows,
           list_sort(list(DISTINCT version) FILTER (text IS NULL)) AS stored_versions,
           list_sort(list(DISTINCT version) FILTER (text IS NOT NULL)) AS archived_versions
    FROM (
        SELECT *, json_array(transaction_amount::VARCHAR, timestamp_str, transaction_type, dep_or_withdraw) AS version
        FROM (FROM stored WHERE is_valid UNION ALL BY NAME FROM archived)
    )
    WHERE dt IN (SELECT dt FROM txn_history INTERSECT SELECT dt FROM txn_archive)
    GROUP BY user_id, transaction_id
)
SELECT user_id, transaction_id,
       CASE WHEN archive_rows = 0 THEN 'history_only'
            WHEN history_rows = 0 THEN 'archive_only'
            WHEN stored_versions != archived_versions THEN 'values_differ'
            WHEN history_rows != archive_rows THEN 'counts_differ' END AS status,
       history_rows, archive_rows
FROM pairs WHERE status IS NOT NULL
