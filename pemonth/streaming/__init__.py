"""Structured Streaming jobs that keep the monthly tables current as data lands."""
