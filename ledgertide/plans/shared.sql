WITH texts AS (
    SELECT message_id, arrival_time, NULL AS dt, NULL::FLOAT AS narrowed, try(decode(payload)) AS text
    FROM txn_messages
    UNION ALL
    SELECT NULL, NULL, dt, transaction_amount, raw_json FROM txn_archive
),
-- Names and values come last first, so that a search finds the last of a repeated name.
members AS (
    SELECT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS record,
           list_reverse(json_keys(record)) AS names,
           list_reverse(json_extract_string(record, '$.*')) AS contents
    FROM texts
),
fields AS (
    SELECT *,
           contents[list_position(names, 'user_id')] AS user_text,
           contents[list_position(names, 'transaction_id')] AS id_text,
           contents[list_position(names, 'transaction_amount')] AS amount_text,
           contents[list_position(names, 'timestamp_str')] AS timestamp_str,
           contents[list_position(names, 'transaction_type')] AS transaction_type,
           contents[list_position(names, 'dep_or_withdraw')] AS dep_or_withdraw
    FROM members
),
times AS (
    SELECT timestamp_str, try_strptime(timestamp_str, '%Y-%m-%d %H:%M:%S') AS event_timestamp
    FROM (SELECT timestamp_str FROM fields UNION SELECT timestamp_str FROM txn_history)
    WHERE regexp_full_match(timestamp_str, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND timestamp_str >= '1970'
),
records AS (
    SELECT *,
           CASE WHEN regexp_full_match(user_text, ' *[+-]?\d+ *') THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(id_text, ' *[+-]?\d+ *') THEN TRY_CAST(id_text AS BIGINT) END AS transaction_id,
           CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(amount_text AS DECIMAL(18, 2)) END AS transaction_amount,
           user_id IS NOT NULL AND transaction_id IS NOT NULL
               AND transaction_amount IS NOT NULL AND event_timestamp IS NOT NULL AS is_valid
    FROM fields LEFT JOIN times USING (timestamp_str)
),
messages AS (
    SELECT * FROM records JOIN txn_messages USING (message_id, arrival_time)
),
-- Valid messages with their `place` in arrival order, and the place of the one that replaces them.
live AS (
    SELECT *, lead(place) OVER (PARTITION BY user_id, transaction_id ORDER BY place) AS replaced_at
    FROM (SELECT *, row_number() OVER (ORDER BY arrival_time, message_id) AS place FROM messages WHERE is_valid)
),
archived AS (
    SELECT * FROM records WHERE message_id IS NULL AND is_valid
),
latest_archived AS (
    SELECT * FROM archived
    QUALIFY row_number() OVER (PARTITION BY user_id, transaction_id ORDER BY dt DESC, text DESC) = 1
),
stored AS (
    SELECT h.* EXCLUDE (event_timestamp), times.event_timestamp, h.event_timestamp AS stored_timestamp,
           user_id IS NOT NULL AND transaction_id IS NOT NULL
               AND transaction_amount IS NOT NULL AND times.event_timestamp IS NOT NULL AS is_valid
    FROM txn_history h LEFT JOIN times ON h.timestamp_str = times.timestamp_str
),
latest_stored AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, transaction_id) AS stored_rows
    FROM stored WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY user_id, transaction_id
        ORDER BY dt DESC, event_timestamp DESC, transaction_amount DESC,
                 transaction_type DESC NULLS LAST, dep_or_withdraw DESC NULLS LAST) = 1
),
-- Stored rows that have a user, and valid messages. Stored rows count as having always been there.
pooled AS (
    SELECT transaction_amount, timestamp_str, user_id, transaction_id, transaction_type, dep_or_withdraw,
           event_timestamp, 'history' AS origin, TIMESTAMP '-infinity' AS arrival_time, is_valid
    FROM stored WHERE user_id IS NOT NULL
    UNION ALL
    SELECT transaction_amount, timestamp_str, user_id, transaction_id, transaction_type, dep_or_withdraw,
           event_timestamp, 'live', arrival_time, true
    FROM live
),
listed (transaction_type, dep_or_withdraw) AS (
    VALUES ('atm', 'dep'), ('atm', 'credit'), ('check', 'dep'), ('check', 'credit')
),
last_window AS (
    SELECT * FROM stored WHERE user_id IS NOT NULL AND event_timestamp BETWEEN '2024-03-11' AND '2024-03-13'
),
first_live_window AS (
    SELECT * FROM pooled WHERE arrival_time < '2024-03-14' AND event_timestamp BETWEEN '2024-03-12' AND '2024-03-14'
),
six_hourly_snapshots AS (
    SELECT user_id, tick - INTERVAL 2 DAY AS window_start, tick AS window_end, {{snapshot_indicators}}
    FROM generate_series(TIMESTAMP '2024-03-02', TIMESTAMP '2024-03-13', INTERVAL 6 HOUR) ticks (tick)
    JOIN stored t ON event_timestamp BETWEEN tick - INTERVAL 2 DAY AND tick
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
file_cells AS (
    SELECT file_path, CASE WHEN file_path LIKE 'dt=%' THEN split_part(file_path, '/', 1)[4:] END AS dt,
           [nullif(CASE WHEN cell LIKE '"%"' THEN regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g') ELSE cell END, '')
            FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)] AS cells
    FROM (
        SELECT file_path, unnest([l FOR l IN regexp_split_to_array(file_text, '\r?\n') IF trim(l) != ''][2:]) AS line
        FROM history_files WHERE NOT regexp_matches(file_path, '(^|/)[_.]')
    )
),
valid_lines AS (
    SELECT TRY_CAST(cells[1] AS DECIMAL(18, 2)) AS transaction_amount, cells[2] AS timestamp_str,
           TRY_CAST(cells[3] AS BIGINT) AS user_id, TRY_CAST(cells[4] AS BIGINT) AS transaction_id,
           cells[5] AS transaction_type, cells[6] AS dep_or_withdraw,
           try_strptime(cells[2], '%Y-%m-%d %H:%M:%S') AS event_timestamp, dt, file_path
    FROM file_cells
    WHERE regexp_full_match(cells[1], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND transaction_amount IS NOT NULL
      AND regexp_full_match(cells[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND event_timestamp >= '1970-01-01'
      AND regexp_full_match(cells[3], ' *[+-]?\d+ *') AND user_id IS NOT NULL
      AND regexp_full_match(cells[4], ' *[+-]?\d+ *') AND transaction_id IS NOT NULL
),
picked_up AS (
    SELECT messages.*, batch_id, started_at
    FROM messages ASOF LEFT JOIN (SELECT started_at, min(batch_id) AS batch_id FROM batch_runs GROUP BY started_at)
      ON arrival_time <= started_at
)
