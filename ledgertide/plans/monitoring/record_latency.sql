SELECT message_id, transaction_id, user_id, batch_id,
       epoch(date_trunc('second', started_at)) - epoch(event_timestamp) AS latency_sec,
       (epoch_us(arrival_time) - epoch_us(event_timestamp)) / 1e6 AS arrival_latency_sec
FROM picked_up WHERE is_valid
