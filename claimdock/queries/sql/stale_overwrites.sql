-- steps: raw_cells typed_cells checked_rows winners no_stored_rows actions versions
SELECT report_id, row_idx, feed, notificationno, plate_or_insured,
       previous.report_id AS previous_report_id,
       ifnull(mail_time < previous.mail_time, false) AS older_mail,
       ifnull(business_date < previous.business_date, false) AS older_business_date,
       amount::DECIMAL(38, 2) - previous.amount AS amount_change,
       valid_to IS NULL AS still_current
FROM versions
WHERE older_mail OR older_business_date
