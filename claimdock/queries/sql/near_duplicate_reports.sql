-- steps: raw_cells typed_cells checked_rows winners
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY report_id) AS size
    FROM winners
    WHERE notificationno IS NOT NULL AND plate_or_insured IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.report_id AS report_a, b.report_id AS report_b, feed, count(*) AS shared_keys,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a
JOIN members b USING (feed, notificationno, plate_or_insured)
WHERE a.report_id < b.report_id
GROUP BY a.report_id, b.report_id, feed, a.size, b.size
HAVING similarity >= 0.8
