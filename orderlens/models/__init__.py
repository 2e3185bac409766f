"""Spark ML models for tasks that hand-written rules and simple reports cannot handle."""
