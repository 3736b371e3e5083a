"""Data quality checks for dropped, duplicated, late or inconsistent records across pipeline stages."""
