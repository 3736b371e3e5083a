"""Tests for the pagepulse library."""
