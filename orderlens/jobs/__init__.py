"""Batch jobs that write warehouse tables.

Each job validates its output before publishing and is safe to rerun after any interruption.
"""
