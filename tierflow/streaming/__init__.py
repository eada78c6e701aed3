"""Structured Streaming versions of the loads: bronze append, current-state upsert,
log ingest and type-2 history per micro-batch."""
