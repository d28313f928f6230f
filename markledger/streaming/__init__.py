"""Structured Streaming jobs that incrementally update stored metrics as files arrive.

Late data is always accepted, so there are no watermarks. State is stored in Parquet tables, versioned by
micro-batch id. Writes are idempotent: a micro-batch replayed after a failure is a no-op if its id is already stored.
"""
