-- The rows that the two claim tables start with.
stored_rows AS (
    SELECT 'total_loss' AS feed, notificationno, veh_plate_number AS plate_or_insured,
           ask_price_start AS business_date, all_damage_loss AS amount,
           mail_sender, mail_time, create_time, update_time
    FROM total_loss_claims
    UNION ALL
    SELECT 'ex_gratia', notificationno, insured, report_date, tr_amount,
           mail_sender, mail_time, create_time, update_time
    FROM ex_gratia_claims
)
