"""Streaming jobs that process all available data in a table and then stop."""
