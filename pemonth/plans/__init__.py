"""Whole jobs: the monthly refresh and its variants, and one function per
reported question taking (spark, root folder of landed tables)."""
