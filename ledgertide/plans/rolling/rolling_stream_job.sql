WITH writes AS (
    SELECT * REPLACE (TIMESTAMP '2024-03-13' AS arrival_time), 0 AS place FROM latest_archived
    UNION ALL BY NAME
    SELECT * EXCLUDE (replaced_at) FROM live
),
entries AS (
    SELECT *, lead(place) OVER (PARTITION BY user_id, transaction_id ORDER BY place) AS replaced_at FROM writes
)
SELECT m.message_id, m.user_id, m.transaction_id, m.event_timestamp - INTERVAL 2 DAY AS window_start,
       m.event_timestamp AS window_end, {{rolling_indicators}}
FROM live m JOIN entries t
  ON t.user_id = m.user_id AND t.place <= m.place AND coalesce(t.replaced_at > m.place, true)
 AND t.arrival_time > m.arrival_time - INTERVAL 2 DAY
 AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
GROUP BY ALL
