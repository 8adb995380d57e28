"""Structured Streaming forms of the supply and demand, archive and quarantine jobs."""
