-- Both claim tables start empty.
stored_rows AS (FROM winners LIMIT 0)
