"""Merging delivered log files into the published tables, in batch or as a Structured Streaming job."""
