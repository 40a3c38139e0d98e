"""Readers of the raw inputs: trip tables, CSV and drifting Parquet files,
manifests and landing listings, paged API pages and keyed catalogue responses."""
