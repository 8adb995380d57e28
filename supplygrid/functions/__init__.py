"""Column expressions: event clocks and buckets, S2 cells, JSON leaf helpers."""
