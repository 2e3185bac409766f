"""Tests for the corpus operators. All inline sample text is synthetic."""
