WITH uninterrupted AS (
    SELECT m.message_id, m.user_id, m.transaction_id, m.event_timestamp AS window_end, {{rolling_indicators}}
    FROM live m JOIN live t
      ON t.user_id = m.user_id AND t.place <= m.place AND coalesce(t.replaced_at > m.place, true)
     AND t.arrival_time > m.arrival_time - INTERVAL 2 DAY
     AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
    GROUP BY ALL
)
SELECT a.message_id, a.user_id, a.transaction_id, a.window_end,
       if(b.message_id IS NULL, 'lost', 'changed') AS change_kind,
       CASE WHEN b.message_id IS NOT NULL THEN {{rolling_changes}} END AS changed_indicators,
       {{rolling_differences}}
FROM uninterrupted a LEFT JOIN ({{rolling_redeploy_job}}) b ON a.message_id = b.message_id
WHERE changed_indicators IS DISTINCT FROM 0
