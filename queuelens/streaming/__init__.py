"""Structured Streaming views over the interval counters."""
