SELECT count(*) AS rows_read, count(*) - count(DISTINCT record_id) AS repeated_rows, count(line) AS non_null_lines,
       count(*) FILTER (line = '') AS empty_lines, count(*) FILTER (modes IS NULL) AS null_modes,
       count(*) FILTER (len(modes) = 0) AS empty_modes, coalesce(sum(len(modes)), 0)::BIGINT AS mode_elements,
       coalesce(sum(len(modes) - list_count(modes)), 0)::BIGINT AS null_mode_elements,
       count(*) FILTER (coalesce(journey, '') = '') AS without_journey
FROM ($records)
