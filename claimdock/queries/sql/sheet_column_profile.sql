-- steps: raw_cells
SELECT feed, position,
       count(*) AS cell_count,
       count(*) FILTER (kind = 'text') AS text_cells,
       count(*) FILTER (kind = 'number') AS number_cells,
       count(*) FILTER (kind = 'bool') AS bool_cells,
       count(*) FILTER (kind = 'error') AS error_cells,
       count(*) FILTER (kind = 'empty') AS empty_cells,
       count(*) FILTER (regexp_matches(text, '[ \t\r\n]')) AS padded_cells,
       count(DISTINCT text) AS distinct_texts,
       max(length(text))::INT AS max_length,
       min(num) FILTER (kind = 'number') AS min_number,
       max(num) FILTER (kind = 'number') AS max_number
FROM raw_cells
GROUP BY ALL
