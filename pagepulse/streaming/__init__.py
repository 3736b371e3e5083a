"""Streaming queries that move events from the feed to the serving store and maintain live views."""
