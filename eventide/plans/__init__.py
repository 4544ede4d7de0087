"""Batch jobs that write tables: ingestion, record log, lake upkeep, index store."""
