"""Serving table maintenance: backlog merges, table rebuilds and compaction."""
