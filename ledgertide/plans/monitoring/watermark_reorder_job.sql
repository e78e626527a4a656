WITH firsts AS (
    SELECT DISTINCT event_timestamp AS since, min(place) OVER (ORDER BY event_timestamp DESC) AS overtaker FROM live
),
judged AS (
    SELECT m.*, overtaker,
           CASE WHEN overtaker < place THEN 'late' WHEN overtaker > place THEN 'released' ELSE 'held' END AS status
    FROM (SELECT *, unnest([5, 10]) AS delay_minutes FROM live) m
    ASOF LEFT JOIN firsts ON event_timestamp + to_minutes(delay_minutes) < since
)
SELECT delay_minutes, message_id, user_id, transaction_id, transaction_amount, transaction_type, dep_or_withdraw,
       event_timestamp, status, (SELECT arrival_time FROM live WHERE live.place = overtaker) AS passed_at,
       CASE WHEN status = 'released' THEN row_number() OVER in_order END AS release_number
FROM judged
WINDOW in_order AS (PARTITION BY delay_minutes, user_id, status ORDER BY event_timestamp, message_id)
