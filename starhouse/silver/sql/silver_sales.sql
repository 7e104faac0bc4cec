SELECT * EXCLUDE (arrived_at, raw) FROM repaired_lines WHERE arrived_at IS NULL
