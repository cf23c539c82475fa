WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS place
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content != ''
), windows AS (
    SELECT doc_id, place AS first_line, lead(place, 2) OVER in_order AS last_line,
           [content, lead(content) OVER in_order, lead(content, 2) OVER in_order] AS contents
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS place FROM later
), spans AS (
    SELECT doc_id, struct_pack(start := min(place)::INT, stop := max(place)::INT + 1) AS span
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed)
    GROUP BY doc_id, run
), rest AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text
    FROM lines ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT d.doc_id,
       coalesce(rest.text, left(d.text, 0)) AS text,
       (SELECT count(*) FROM lines WHERE doc_id = d.doc_id) AS n_lines,
       (SELECT count(*) FROM removed WHERE doc_id = d.doc_id) AS removed_lines,
       coalesce((SELECT list(span ORDER BY span) FROM spans WHERE doc_id = d.doc_id), []) AS removed_spans
FROM documents d LEFT JOIN rest USING (doc_id)
