-- steps: raw_cells typed_cells checked_rows winners no_stored_rows actions versions
SELECT report_id, row_idx, feed, notificationno, plate_or_insured, business_date, amount,
       mail_sender, mail_time, version_no, arrived_at AS valid_from, valid_to
FROM versions
