-- The rows that pass their feed's filter, with the reason if they are rejected.
checked_rows AS (
    SELECT report_id, row_idx, feed,
           any_value(as_text) FILTER (position = if(feed = 'total_loss', 3, 4)) AS notificationno,
           any_value(as_text) FILTER (position = if(feed = 'total_loss', 15, 5)) AS plate_or_insured,
           any_value(as_date) FILTER (position = if(feed = 'total_loss', 5, 2)) AS business_date,
           any_value(as_amount) FILTER (position = if(feed = 'total_loss', 23, 8)) AS amount,
           mail_sender, mail_time, arrived_at,
           any_value(regexp_replace(as_text, '[ \t\r\n]', '', 'g')) FILTER (position = 4) AS label,
           CASE WHEN count(*) < if(feed = 'total_loss', 43, 11) THEN 'short_row'
                WHEN feed = 'ex_gratia' AND business_date IS NULL THEN 'bad_date'
                ELSE arg_min(error_code, position) END AS fault
    FROM typed_cells
    JOIN reports USING (report_id, feed)
    GROUP BY report_id, row_idx, feed, mail_sender, mail_time, arrived_at
)
