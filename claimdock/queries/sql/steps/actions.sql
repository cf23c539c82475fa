-- Every table row meets the winners of its key one turn at a time.
starters AS (
    FROM winners ANTI JOIN stored_rows USING (feed, notificationno, plate_or_insured)
    WHERE turn = 1 OR notificationno IS NULL OR plate_or_insured IS NULL
), turns AS (
    (
        SELECT feed, notificationno, plate_or_insured, mail_sender, mail_time,
               0::BIGINT AS turn, NULL::BIGINT AS report_id, NULL::BIGINT AS row_idx, false AS wrote
        FROM stored_rows
        UNION ALL
        SELECT feed, notificationno, plate_or_insured, mail_sender, mail_time,
               turn, report_id, row_idx, true
        FROM starters
    )
    UNION ALL
    SELECT feed, notificationno, plate_or_insured,
           if(wrote, mail_sender, held_sender), if(wrote, mail_time, held_time),
           turn, report_id, row_idx, wrote
    FROM (
        SELECT w.*, t.mail_sender AS held_sender, t.mail_time AS held_time,
               (t.mail_sender <> w.mail_sender AND t.mail_time <> w.mail_time) IS TRUE AS wrote
        FROM turns t
        JOIN winners w USING (feed, notificationno, plate_or_insured)
        WHERE w.turn = t.turn + 1
    )
), actions AS (
    SELECT winners.*, ifnull(writes, 0) AS rows_written,
           CASE WHEN starts THEN 'inserted' WHEN writes > 0 THEN 'updated'
                ELSE 'skipped' END AS merge_action
    FROM winners
    LEFT JOIN (SELECT report_id, row_idx, true AS starts FROM starters) USING (report_id, row_idx)
    LEFT JOIN (SELECT report_id, row_idx, count(*) AS writes FROM turns WHERE wrote GROUP BY ALL)
        USING (report_id, row_idx)
)
