WITH taken AS (
    SELECT * EXCLUDE (replaced_at), if(arrival_time < '2024-03-14 12:00:00', 1, 2) AS run_number
    FROM live WHERE arrival_time < '2024-03-14 12:00:00' OR arrival_time >= '2024-03-14 18:00:00'
),
reloaded AS (
    SELECT * FROM taken WHERE run_number = 1
    QUALIFY row_number() OVER (PARTITION BY user_id, transaction_id ORDER BY arrival_time::DATE DESC, payload DESC) = 1
),
entries AS (
    SELECT *, lead(place) OVER (PARTITION BY run_number, user_id, transaction_id ORDER BY place) AS replaced_at
    FROM (
        SELECT * REPLACE (2 AS run_number, 0 AS place, TIMESTAMP '2024-03-14 18:00:00' AS arrival_time) FROM reloaded
        UNION ALL
        SELECT * FROM taken
    )
)
SELECT m.message_id, m.run_number, m.user_id, m.transaction_id, m.event_timestamp - INTERVAL 2 DAY AS window_start,
       m.event_timestamp AS window_end, {{rolling_indicators}}
FROM taken m JOIN entries t
  ON t.run_number = m.run_number AND t.user_id = m.user_id
 AND t.place <= m.place AND coalesce(t.replaced_at > m.place, true)
 AND t.arrival_time > m.arrival_time - INTERVAL 2 DAY
 AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
GROUP BY ALL
