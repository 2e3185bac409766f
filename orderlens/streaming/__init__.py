"""Structured Streaming jobs that incrementally update tables as files and loads arrive.

Orders can arrive months late, so the jobs use no watermarks and never drop late data. Unbounded
state is kept in stored tables rather than in executor state. Every job resumes from its
checkpoint, and reprocessing a batch after a restart is idempotent.
"""
