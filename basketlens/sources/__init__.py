"""Readers and writers: Parquet tables, headed CSV, raw text feeds and text reports."""
