"""Structured Streaming jobs that keep running totals as section returns arrive."""
