"""Structured Streaming jobs that incrementally update stored tables as files are added to an input table.

Each job processes the available data in micro-batches of `files_per_batch` files, then stops. When
restarted with the same output folder, it resumes from its checkpoint. Filings can be amended years later,
so there are no watermarks and late data is never dropped. State is kept in the stored tables,
and batch writes are idempotent.
"""
