-- steps: raw_cells typed_cells checked_rows winners no_stored_rows actions versions
SELECT report_id, row_idx, feed, notificationno, plate_or_insured, business_date, amount,
       mail_sender, mail_time
FROM (
    FROM versions WHERE valid_to IS NULL
    UNION ALL BY NAME
    FROM winners WHERE notificationno IS NULL OR plate_or_insured IS NULL
)
