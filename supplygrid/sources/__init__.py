"""Declared schemas and readers of the feeds and tables, and where jobs write."""
