"""Structured Streaming versions of the run load, the timeline and the reports."""
