WITH write_offs AS (
    SELECT veh_frame_number, notificationno,
           min(notificationtime) AS notified_at, min(veh_plate_number) AS plate
    FROM total_loss_claims
    WHERE veh_frame_number IS NOT NULL AND notificationno IS NOT NULL
      AND notificationtime IS NOT NULL
    GROUP BY 1, 2
)
SELECT veh_frame_number, notificationno, notified_at,
       lag(notificationno) OVER in_order AS previous_notificationno,
       (notified_at::DATE - lag(notified_at::DATE) OVER in_order)::INT AS days_between,
       plate <> lag(plate) OVER in_order AS plate_changed
FROM write_offs
WINDOW in_order AS (PARTITION BY veh_frame_number ORDER BY notified_at, notificationno)
QUALIFY previous_notificationno IS NOT NULL
