-- steps: raw_cells typed_cells checked_rows winners stored_rows actions
SELECT report_id, row_idx, feed, merge_action, rows_written FROM actions
