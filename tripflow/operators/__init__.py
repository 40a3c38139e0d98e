"""Filters, size-checked lookup joins, deduplication and top-k helpers."""
