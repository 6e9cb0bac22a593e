"""Whole queries: each takes a session and a table folder and returns a DataFrame."""
