SELECT * EXCLUDE (cells) FROM judged_lines WHERE reason IS NOT NULL
