-- steps: raw_cells typed_cells
SELECT * EXCLUDE (feed, type) FROM typed_cells
