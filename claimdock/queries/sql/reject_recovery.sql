-- steps: raw_cells typed_cells checked_rows
SELECT bad.report_id, bad.row_idx, bad.feed, bad.notificationno, bad.plate_or_insured,
       first(good.report_id ORDER BY good.arrived_at, good.report_id) AS recovered_report_id,
       (epoch_us(min(good.arrived_at)) - epoch_us(min(bad.arrived_at))) // 1000000 AS wait_seconds
FROM (FROM checked_rows WHERE fault IS NOT NULL) bad
LEFT JOIN (FROM checked_rows WHERE fault IS NULL) good
       ON good.feed = bad.feed
      AND good.notificationno = bad.notificationno
      AND good.plate_or_insured = bad.plate_or_insured
      AND (good.arrived_at, good.report_id) > (bad.arrived_at, bad.report_id)
GROUP BY ALL
