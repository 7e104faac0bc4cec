"""Readers for CRM and ERP source data: CSV extracts and Parquet tables."""
