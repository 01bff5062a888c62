-- uses: species_file_lines
SELECT window_start, run_ts, stage, species_key, count(nullif(line_text, '')) AS n_lines
    FROM species_file_lines GROUP BY ALL
