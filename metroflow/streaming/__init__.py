"""Structured Streaming jobs over the collector's landing folder and invocation log."""
