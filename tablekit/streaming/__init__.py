"""Incremental loads: a streaming JSON-field job with exactly-once output,
and an idempotent merge of repeated deliveries into a partitioned table."""
