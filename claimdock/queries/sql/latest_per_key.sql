-- steps: raw_cells typed_cells checked_rows winners
SELECT * EXCLUDE (mail_sender, mail_time, arrived_at, turn) FROM winners
