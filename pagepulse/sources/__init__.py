"""Data sources and sinks: input tables, logs, keyed tables and scratch space."""
