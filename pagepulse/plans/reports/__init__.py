"""Compute, store, backfill, refresh and serve the hourly reports."""
