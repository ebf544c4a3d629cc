"""Operators for preparing text corpora on Spark: deduplication, filtering,
decontamination, tokenization and conversation building."""
