"""Ingestion of landed CSV files into raw tables: backfill, validation, file selection and idempotent loads."""
