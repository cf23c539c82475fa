-- steps: raw_cells typed_cells checked_rows winners no_stored_rows actions versions
SELECT *, sum(movement) OVER (PARTITION BY feed, cohort ORDER BY lag_months) AS booked
FROM (
    SELECT feed, date_trunc('month', first_seen)::DATE AS cohort,
           date_diff('month', first_seen, arrived_at)::INT AS lag_months,
           count(*) AS versions,
           sum(ifnull(amount, 0)) - sum(ifnull(previous.amount, 0)) AS movement
    FROM versions
    GROUP BY ALL
)
