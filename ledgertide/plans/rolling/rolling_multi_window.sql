SELECT m.user_id, m.transaction_id, m.event_timestamp AS window_end, {{several_windows}}
FROM latest_stored m JOIN latest_stored t
  ON t.user_id = m.user_id AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 7 DAY AND m.event_timestamp
GROUP BY ALL
