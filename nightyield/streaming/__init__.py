"""Structured Streaming jobs that incrementally maintain tables matching the batch output for all input so far.

Late data is always accepted, so there are no watermarks. Each micro-batch appends only the rows it changes, and is
skipped if replayed after a restart. To resume a job, restart it with the same folder.
"""
