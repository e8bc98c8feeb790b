"""Structured Streaming sources, sinks, windows, state and run helpers."""
