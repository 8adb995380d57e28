"""Ride-hailing supply and demand analytics on Spark: feed parsing, S2 map cells,
time buckets, supply and demand with an append-only revision history, a raw
event archive, reports and audits, in batch and in Structured Streaming."""
