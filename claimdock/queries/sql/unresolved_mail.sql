SELECT message_id,
       count(DISTINCT run_at) AS attempts,
       min(run_at) AS first_run_at,
       max(run_at) AS last_run_at,
       first(status ORDER BY run_at DESC, feed NULLS FIRST) AS last_status,
       first(mail_sender ORDER BY run_at DESC, feed NULLS FIRST) AS mail_sender,
       (DATE '2025-01-01' - min(run_at)::DATE)::INT AS days_waiting,
       message_id IN (SELECT message_id FROM mailbox) AS in_mailbox
FROM load_ledger
GROUP BY message_id
HAVING NOT bool_or(status = 'loaded')
