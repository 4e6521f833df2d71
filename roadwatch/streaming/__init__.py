"""Structured Streaming forms of the detectors and their sinks."""
