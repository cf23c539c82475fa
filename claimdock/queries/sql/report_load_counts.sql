-- steps: raw_cells typed_cells checked_rows winners stored_rows actions
WITH counts AS (
    SELECT report_id, reports.feed,
           count(row_idx) AS row_count,
           count(row_idx) - count(checked_rows.feed) AS filtered,
           count(fault) AS failed,
           count(checked_rows.feed) - failed AS imported,
           imported - count(merge_action) AS superseded,
           count(*) FILTER (merge_action = 'inserted') AS inserted,
           count(*) FILTER (merge_action = 'updated') AS updated,
           count(*) FILTER (merge_action = 'skipped') AS skipped,
           ifnull(sum(rows_written), 0)::BIGINT AS merged
    FROM reports
    LEFT JOIN sheet_rows USING (report_id)
    LEFT JOIN checked_rows USING (report_id, row_idx)
    LEFT JOIN actions USING (report_id, row_idx)
    WHERE reports.feed IN ('total_loss', 'ex_gratia')
    GROUP BY 1, 2
)
SELECT *, format('导入数据{}条,失败{}条，更新到最终表{}条', imported, failed, merged) AS summary
FROM counts
