SELECT *, CAST(snapshot_sum - rolling_sum AS DECIMAL(28, 2)) AS sum_difference,
       snapshot_count = rolling_count AND snapshot_sum = rolling_sum AS agrees
FROM (
    SELECT user_id, transaction_type, dep_or_withdraw,
           count(*) - count(text) AS snapshot_count, count(text) AS rolling_count,
           CAST(coalesce(sum(transaction_amount) FILTER (text IS NULL), 0) AS DECIMAL(28, 2)) AS snapshot_sum,
           CAST(coalesce(sum(transaction_amount) FILTER (text IS NOT NULL), 0) AS DECIMAL(28, 2)) AS rolling_sum
    FROM (FROM last_window UNION ALL BY NAME FROM latest_archived) NATURAL JOIN listed
    WHERE transaction_amount IS NOT NULL AND event_timestamp BETWEEN '2024-03-11' AND '2024-03-13'
    GROUP BY ALL
)
