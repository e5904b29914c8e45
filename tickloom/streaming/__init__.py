"""Structured Streaming jobs over landed files.

Feeds can deliver data days late and send duplicates at any time, so a watermark would drop rows,
and without one state would grow unbounded. These jobs therefore keep no streaming state. They look
up what they need in the stored table partitions that a batch affects, and their writes are
idempotent, so replaying a batch has no effect.
"""
