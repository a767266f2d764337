"""Batch jobs: the warehouse load, the daily staging pipeline, publishing and backfills."""
