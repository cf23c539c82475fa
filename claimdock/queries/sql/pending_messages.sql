SELECT m.message_id, m.arrived_at, count(DISTINCT l.run_at) AS attempts, max(l.run_at) AS last_run_at
FROM mailbox m
LEFT JOIN load_ledger l USING (message_id)
WHERE m.message_id NOT IN (SELECT message_id FROM load_ledger WHERE status = 'loaded')
GROUP BY ALL
