-- Every cell of the two feeds' reports, with malformed cells turned into empty ones.
raw_cells AS (
    SELECT * EXCLUDE (cell),
           CASE WHEN cell.kind = 'text' THEN cell.text END AS text,
           CASE WHEN cell.kind IN ('number', 'bool', 'error') AND isfinite(cell.num)
                THEN cell.num + 0 END AS num,
           CASE WHEN text IS NULL AND num IS NULL THEN 'empty' ELSE cell.kind END AS kind
    FROM (
        SELECT feed, report_id, row_idx, datemode,
               (generate_subscripts(cells, 1) - 1)::INT AS position, unnest(cells) AS cell
        FROM sheet_rows
        JOIN reports USING (report_id)
        WHERE feed IN ('total_loss', 'ex_gratia')
    )
)
