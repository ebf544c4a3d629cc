"""Readers of landed inputs and the versioned store of published tables."""
