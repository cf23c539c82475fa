-- The winners that were written under a complete key, each with the one before it.
versions AS (
    SELECT *, row_number() OVER in_turn AS version_no,
           first(arrived_at) OVER in_turn AS first_seen,
           lead(arrived_at) OVER in_turn AS valid_to,
           lag(struct_pack(report_id, mail_time, business_date, amount)) OVER in_turn AS previous
    FROM actions
    WHERE rows_written > 0 AND notificationno IS NOT NULL AND plate_or_insured IS NOT NULL
    WINDOW in_turn AS (PARTITION BY feed, notificationno, plate_or_insured ORDER BY turn)
)
