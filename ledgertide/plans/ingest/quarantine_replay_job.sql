WITH aliased AS (
    SELECT *, contents[list_position(names, 'userId')] AS other_user,
           contents[list_position(names, 'amount')] AS other_amount
    FROM messages WHERE NOT is_valid
),
reread AS (
    SELECT * REPLACE (
        coalesce(user_id, CASE WHEN regexp_full_match(other_user, ' *[+-]?\d+ *')
                               THEN TRY_CAST(other_user AS BIGINT) END) AS user_id,
        coalesce(transaction_amount,
                 CASE WHEN regexp_full_match(other_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      THEN TRY_CAST(other_amount AS DECIMAL(18, 2)) END) AS transaction_amount)
    FROM aliased
)
SELECT message_id,
       if(user_id IS NULL OR transaction_id IS NULL OR transaction_amount IS NULL OR event_timestamp IS NULL,
          'rejected', 'recovered') AS outcome,
       user_id, transaction_id, transaction_amount, timestamp_str, transaction_type, dep_or_withdraw,
       CASE WHEN outcome = 'recovered' THEN strftime(arrival_time, '%Y-%m-%d') END AS dt
FROM reread
