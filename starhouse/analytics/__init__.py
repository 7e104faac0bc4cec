"""Sales analyses and reports."""
