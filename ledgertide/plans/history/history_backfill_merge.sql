SELECT transaction_amount, timestamp_str, user_id, transaction_id, transaction_type, dep_or_withdraw,
       event_timestamp, dt, 'history' AS origin
FROM stored
UNION ALL
SELECT l.* EXCLUDE (dt, file_path), min(dt), 'files'
FROM valid_lines l
WHERE NOT EXISTS (
    FROM stored s
    WHERE s.user_id = l.user_id AND s.transaction_id = l.transaction_id
      AND s.transaction_amount = l.transaction_amount AND s.timestamp_str = l.timestamp_str
      AND s.transaction_type IS NOT DISTINCT FROM l.transaction_type
      AND s.dep_or_withdraw IS NOT DISTINCT FROM l.dep_or_withdraw
)
GROUP BY ALL
