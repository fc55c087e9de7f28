"""Readers that cut raw dump files and CSV exports into rows."""
