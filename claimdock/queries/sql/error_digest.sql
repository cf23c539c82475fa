-- steps: raw_cells typed_cells checked_rows
SELECT report_id, feed, count(*) AS failed,
       string_agg(concat(label, E'\r\n', fault), E'\r\n' ORDER BY row_idx) AS errors
FROM checked_rows
WHERE fault IS NOT NULL
GROUP BY ALL
