"""Readers for review tables, raw JSON Lines, record streams and result exports."""
