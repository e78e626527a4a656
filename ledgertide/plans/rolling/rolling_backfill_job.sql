SELECT m.user_id, m.transaction_id, m.event_timestamp - INTERVAL 2 DAY AS window_start,
       m.event_timestamp AS window_end, {{rolling_indicators}}
FROM latest_stored m JOIN latest_stored t
  ON t.user_id = m.user_id AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
GROUP BY ALL
