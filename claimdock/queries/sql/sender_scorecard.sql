WITH senders AS (
    SELECT lower(mail_sender) AS sender,
           count(DISTINCT message_id) AS messages,
           count(DISTINCT message_id) FILTER (status = 'loaded') AS loaded_messages,
           count(*) FILTER (status <> 'loaded') AS failed_attempts,
           coalesce(sum(imported) FILTER (status = 'loaded'), 0)::BIGINT AS imported,
           coalesce(sum(failed) FILTER (status = 'loaded'), 0)::BIGINT AS failed,
           coalesce(sum(merged) FILTER (status = 'loaded'), 0)::BIGINT AS merged
    FROM (SELECT DISTINCT * FROM load_ledger)
    GROUP BY 1
)
SELECT sender, EXISTS (FROM allowlist WHERE sender_key = sender) AS listed, * EXCLUDE (sender),
       failed / nullif(imported + failed, 0) AS reject_rate
FROM senders
