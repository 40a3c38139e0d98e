"""Data tests that report violation counts per check and column."""
