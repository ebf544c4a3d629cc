"""Monthly valuation time series on Spark.

Rolls trade prints or vendor bars up into monthly bars, attaches published and
live price/earnings ratios with their provenance, derives implied earnings per
share, keeps a stored monthly table current by keyed upserts (batch or
Structured Streaming) and answers the analytical questions asked of that table.
Every operator is keyed by ``ticker`` so one job serves any number of instruments.
"""

__all__ = ["schemas", "params"]
