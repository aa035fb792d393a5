"""Keeping tables current as log rows arrive.

Structured Streaming decides which files make a batch, and replays a batch after a stop. What must
be remembered between batches is kept in tables, not behind a watermark: files land in any order,
and a watermark would discard the rows of one that comes late without a trace.
"""
