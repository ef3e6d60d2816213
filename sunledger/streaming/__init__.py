"""Structured Streaming versions of the monthly roll-ups, ticket metrics, alerts, sessions and ingest.

Streams keep their aggregation state in Spark's checkpointed state store and
write through idempotent sinks, so a restart resumes where the last committed
micro-batch ended and never counts a row twice.  No row is dropped for being
late: aggregates are keyed by calendar month or hour without a watermark, so
a late reading updates its month whenever it arrives.
"""
