"""Inputs: operational tables (Parquet, JDBC), raw logs, landing-file names, file-system helpers."""
