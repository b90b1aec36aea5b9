"""Restart-safe Structured Streaming versions of the jobs.

Every stream writes each micro-batch's output under ``batch=<id>`` folders
with overwrite, so a batch that is replayed after a failure replaces its own
earlier attempt and nothing is applied twice. Readers only trust batches that
the stream has committed.
"""
