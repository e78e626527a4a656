WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT m.message_id, m.user_id, m.transaction_id, m.event_timestamp, m.arrival_time AS alert_time,
           CAST(sum(t.transaction_amount) AS DECIMAL(28, 2)) AS rolling_sum, count(*) AS rolling_count
    FROM live m JOIN live t USING (user_id, transaction_type, dep_or_withdraw)
    WHERE transaction_type = 'atm' AND dep_or_withdraw = 'credit'
      AND t.place <= m.place AND coalesce(t.replaced_at > m.place, true)
      AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
    GROUP BY ALL HAVING rolling_sum > 1000
),
alerts AS (
    (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY alert_time, message_id) = 1)
    UNION ALL
    (SELECT c.* FROM candidates c
     JOIN alerts a ON c.user_id = a.user_id AND c.alert_time >= a.alert_time + INTERVAL 24 HOUR
     QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY c.alert_time, c.message_id) = 1)
)
SELECT * FROM alerts
