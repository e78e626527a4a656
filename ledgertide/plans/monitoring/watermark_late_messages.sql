SELECT *, date_diff('second', event_timestamp, watermark_time) AS seconds_behind
FROM (
    SELECT message_id, user_id, transaction_id, event_timestamp,
           max(event_timestamp) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 MINUTE AS watermark_time
    FROM live
)
WHERE event_timestamp < watermark_time
