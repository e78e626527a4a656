WITH judged AS (
    SELECT * EXCLUDE (replaced_at),
           event_timestamp + INTERVAL 5 MINUTE < max(event_timestamp) OVER (PARTITION BY user_id ORDER BY place)
               AS is_late
    FROM live
),
entries AS (
    SELECT *, lead(place) OVER (PARTITION BY user_id, transaction_id ORDER BY place) AS replaced_at
    FROM judged WHERE NOT is_late
),
indicators AS (
    SELECT m.message_id, {{rolling_indicators}}
    FROM entries m JOIN entries t
      ON t.user_id = m.user_id AND t.place <= m.place AND coalesce(t.replaced_at > m.place, true)
     AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
    GROUP BY ALL
)
SELECT message_id, user_id, transaction_id, is_late, event_timestamp - INTERVAL 2 DAY AS window_start,
       event_timestamp AS window_end, indicators.* EXCLUDE (message_id)
FROM judged LEFT JOIN indicators USING (message_id)
