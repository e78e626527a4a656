WITH differences AS (
    SELECT m.message_id, m.user_id, m.transaction_id, m.event_timestamp AS window_end,
           t.transaction_type || '/' || t.dep_or_withdraw AS category,
           if(t.replaced_at IS NULL, t.transaction_amount, 0)::DECIMAL(28, 2)
               - if(t.place <= m.place AND coalesce(t.replaced_at > m.place, true), t.transaction_amount, 0) AS drift
    FROM live m JOIN (FROM live NATURAL JOIN listed) t
      ON t.user_id = m.user_id AND t.event_timestamp BETWEEN m.event_timestamp - INTERVAL 2 DAY AND m.event_timestamp
)
SELECT message_id, user_id, transaction_id, window_end,
       sum(if(category = 'atm/dep', drift, 0))::DECIMAL(28, 2) AS atm_dep_drift,
       sum(if(category = 'atm/credit', drift, 0))::DECIMAL(28, 2) AS atm_credit_drift,
       sum(if(category = 'check/dep', drift, 0))::DECIMAL(28, 2) AS check_dep_drift,
       sum(if(category = 'check/credit', drift, 0))::DECIMAL(28, 2) AS check_credit_drift
FROM differences GROUP BY ALL
HAVING atm_dep_drift != 0 OR atm_credit_drift != 0 OR check_dep_drift != 0 OR check_credit_drift != 0
