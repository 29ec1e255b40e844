"""Readers and writers: media folders, CSV files, staging, external tables and result logs."""
