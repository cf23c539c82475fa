-- The layout cells of the rows that pass their feed's filter, converted by position.
layout_cells AS (
    SELECT *,
           CASE WHEN position IN if(feed = 'total_loss', [0, 5, 6, 16, 33, 34, 35, 36], [2])
                THEN 'date'
                WHEN position IN if(feed = 'total_loss', [20, 21, 22, 23, 24, 26, 27, 28, 32], [6, 7, 8])
                THEN 'amount'
                WHEN position IN if(feed = 'total_loss', [3, 15], [4, 5]) THEN 'key'
                ELSE 'text' END AS type,
           regexp_replace(text, '[ \t\r\n]', '', 'g') AS stripped,
           try_cast(split_part(num::VARCHAR, 'e', 2) AS INT) AS exponent,
           regexp_replace(num::VARCHAR, '^-|\.|e.*', '', 'g') AS digits,
           CASE WHEN exponent IS NULL THEN regexp_replace(num::VARCHAR, '\.0$', '')
                WHEN exponent > 0 THEN if(num < 0, '-', '') || rpad(digits, exponent + 1, '0')
                ELSE if(num < 0, '-0.', '0.') || repeat('0', -exponent - 1) || digits END AS plain,
           if(datemode = 1, TIMESTAMP '1904-01-01', TIMESTAMP '1899-12-30') + to_seconds(
               CASE WHEN kind = 'number' AND abs(num) < 1e7
                    THEN floor(num) * 86400 + round_even((num - floor(num)) * 86400, 0) END::BIGINT
           ) AS moment
    FROM raw_cells
    WHERE position < if(feed = 'total_loss', 43, 11)
    QUALIFY bool_or(if(feed = 'total_loss', position = 10 AND stripped = '深圳分公司',
                       position = 8 AND num IS NOT NULL)) OVER (PARTITION BY report_id, row_idx)
), typed_cells AS (
    SELECT feed, type, report_id, row_idx, position,
           nullif(CASE type WHEN 'text' THEN ifnull(text, plain)
                            WHEN 'key' THEN ifnull(stripped, plain) END, '') AS as_text,
           try_cast(CASE WHEN type <> 'amount' THEN NULL
                         WHEN kind = 'number' THEN plain
                         WHEN text SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                         THEN text END AS DECIMAL(18, 2)) AS as_amount,
           CASE WHEN type = 'date' AND year(moment) <= 9999
                 AND moment >= if(datemode = 1, DATE '1904-01-02', DATE '1900-03-01')
                THEN moment END AS as_date,
           CASE WHEN ifnull(text, plain) <> '' AND as_amount IS NULL AND as_date IS NULL
                THEN CASE type WHEN 'amount' THEN 'bad_number' WHEN 'date' THEN 'bad_date' END
           END AS error_code
    FROM layout_cells
)
