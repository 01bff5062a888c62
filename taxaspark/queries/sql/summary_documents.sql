-- Python dict text is rewritten as JSON token by token.
SELECT file_path, line_no, doc
FROM (
    SELECT *, array_to_string([
        CASE WHEN token = 'None' THEN 'null'
            WHEN token LIKE '''%''' THEN '"' || replace(replace(token[2:-2], '\''', ''''), '"', '\"') || '"'
            ELSE token END
        FOR token IN regexp_extract_all(line_text, '"(\\.|[^"\\])*"|''(\\.|[^''\\])*''|None|[^"''N]+|.')], '') AS doc
    FROM run_files
    WHERE ends_with(file_path, '/spatial/spatial_annotations_summary.jsonl')
)
WHERE json_valid(doc) AND regexp_matches(doc, '^\s*\{')
