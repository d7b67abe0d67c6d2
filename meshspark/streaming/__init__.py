"""Structured Streaming operators: payload decoding, sinks, joins and
stateful aggregates."""
