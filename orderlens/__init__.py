"""Transform raw order exports into a clean, typed table and derived sales metrics."""

__version__ = "0.1.0"
