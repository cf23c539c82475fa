-- Each report's winning row per key, and its turn among the winners of that key.
winners AS (
    SELECT *, row_number() OVER (
                  PARTITION BY feed, notificationno, plate_or_insured ORDER BY arrived_at, report_id
              ) AS turn
    FROM (
        SELECT * EXCLUDE (label, fault), count(*) OVER rivals AS candidates
        FROM checked_rows
        WHERE fault IS NULL
        WINDOW rivals AS (PARTITION BY report_id, notificationno, plate_or_insured)
        QUALIFY row_number() OVER (rivals ORDER BY business_date DESC NULLS FIRST, row_idx) = 1
    )
)
