"""Incrementally loaded tables. Batch loads are idempotent and safe to retry after a failure."""
