"""Column expressions shared by cleaning rules, quality checks and reports."""
