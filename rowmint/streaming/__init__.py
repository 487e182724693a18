"""Structured Streaming jobs.

These jobs use no watermarks, so late data is never dropped. Each function returns a `DataStreamWriter`
with its checkpoint location set; the caller chooses the trigger and passes the writer to `batches.start`.
"""
