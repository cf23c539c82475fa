WITH arrivals AS (
    SELECT lower(mail_sender) AS sender_key, arrived_at::DATE AS day
    FROM reports
    WHERE feed IN ('total_loss', 'ex_gratia')
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM arrivals
), silent AS (
    SELECT sender_key, unnest((SELECT list(day) FROM calendar)) AS day FROM allowlist
    EXCEPT
    FROM arrivals
), stretches AS (
    SELECT *, day - (row_number() OVER (PARTITION BY sender_key ORDER BY day))::INT AS stretch
    FROM silent
)
SELECT sender_key, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days
FROM stretches
GROUP BY sender_key, stretch
HAVING count(*) >= 7
