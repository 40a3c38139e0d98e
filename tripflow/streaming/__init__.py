"""Structured Streaming over the trip message topic: decoding, event-time
windows, keyed sinks and the stream jobs."""
