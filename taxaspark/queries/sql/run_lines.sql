SELECT file_path, line_no, line_text, substr(parts[2], 14) AS window_start, substr(parts[3], 8) AS run_ts,
    array_to_string(parts[4:], '/') AS artifact,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS doc
FROM (SELECT *, string_split(file_path, '/') AS parts FROM run_files)
WHERE regexp_matches(file_path, '^runs/window_start=[^/]*/run_ts=[^/]*/')
