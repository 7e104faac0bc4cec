"""Data quality: check suites that count violations and audits that list the failing rows."""
