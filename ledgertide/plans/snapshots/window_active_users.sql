SELECT user_id, TIMESTAMP '2024-03-12' AS window_start, TIMESTAMP '2024-03-14' AS window_end,
       bool_or(origin = 'history') AS in_history, bool_or(origin = 'live') AS in_live,
       count(listed.transaction_type) > 0 AS has_listed_category
FROM first_live_window LEFT JOIN listed USING (transaction_type, dep_or_withdraw)
GROUP BY user_id
