"""Ingest, store, report on and analyse page-creation events with Spark."""

__version__ = "0.1.0"
