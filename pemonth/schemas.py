"""Fixed schemas of the landed inputs and of the stored monthly table.

Landed inputs are always read with these schemas, so extra vendor columns are
dropped at the scan and a type drift in the files fails loudly instead of
silently changing results.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LISTINGS = StructType([
    StructField("ticker", StringType()),
    StructField("symbol", StringType()),
    StructField("tz", StringType()),
    StructField("kind", StringType()),
    StructField("listed_from", DateType()),
])

# ts is exchange-local wall-clock time; landed_at is the UTC arrival instant.
TICKS = StructType([
    StructField("ticker", StringType()),
    StructField("ts", TimestampNTZType()),
    StructField("seq", LongType()),
    StructField("price", DoubleType()),
    StructField("volume", LongType()),
    StructField("landed_at", TimestampType()),
])

# date is the UTC instant of local midnight on the 1st of the month.
VENDOR_BARS = StructType([
    StructField("ticker", StringType()),
    StructField("date", TimestampType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", DoubleType()),
    StructField("dividends", DoubleType()),
    StructField("stock_splits", DoubleType()),
    StructField("fetched_at", TimestampType()),
])

# The three CSV fields of a published ratio file, kept as unparsed text.
RATIO_HISTORY = StructType([
    StructField("ticker", StringType()),
    StructField("line_no", LongType()),
    StructField("date", StringType()),
    StructField("pe_ratio", StringType()),
    StructField("pe_source", StringType()),
])

RATIO_FALLBACK = StructType([
    StructField("ticker", StringType()),
    StructField("date", StringType()),
    StructField("pe_ratio", DoubleType()),
])

RESPONSES = StructType([
    StructField("resp_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("content_type", StringType()),
    StructField("body", StringType()),
])

PRICE = DecimalType(12, 2)
RATIO = DecimalType(8, 2)
EPS = DecimalType(10, 4)

# The stored monthly valuation table: one row per (ticker, date).
VALUATIONS = StructType([
    StructField("id", LongType()),
    StructField("date", DateType()),
    StructField("ticker", StringType()),
    StructField("open", PRICE),
    StructField("high", PRICE),
    StructField("low", PRICE),
    StructField("close", PRICE),
    StructField("volume", LongType()),
    StructField("pe_ratio", RATIO),
    StructField("eps_ttm", EPS),
    StructField("pe_source", StringType()),
    StructField("updated_at", TimestampType()),
])

STORED_COLUMNS = [f.name for f in VALUATIONS.fields]

# Monthly bars as the price stage hands them on.
BARS = StructType([
    StructField("ticker", StringType()),
    StructField("date", DateType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
])

BAR_COLUMNS = [f.name for f in BARS.fields]

# Built rows in the order the run writes them (eleven columns, no id).
BUILT_COLUMNS = [
    "date", "ticker", "open", "high", "low", "close", "volume",
    "pe_ratio", "eps_ttm", "pe_source", "updated_at",
]

# The export record layout: dates and timestamps as text, nulls explicit.
EXPORT_RECORD = StructType([
    StructField("date", StringType()),
    StructField("ticker", StringType()),
    StructField("open", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("close", DoubleType()),
    StructField("volume", LongType()),
    StructField("pe_ratio", DoubleType()),
    StructField("eps_ttm", DoubleType()),
    StructField("pe_source", StringType()),
    StructField("updated_at", StringType()),
])

LANDED = {
    "listings": LISTINGS,
    "ticks": TICKS,
    "vendor_bars": VENDOR_BARS,
    "ratio_history": RATIO_HISTORY,
    "ratio_fallback": RATIO_FALLBACK,
    "responses": RESPONSES,
    "valuations": VALUATIONS,
}

__all__ = [
    "LANDED", "LISTINGS", "TICKS", "VENDOR_BARS",
    "RATIO_HISTORY", "RATIO_FALLBACK", "RESPONSES", "VALUATIONS", "BARS",
    "STORED_COLUMNS", "BAR_COLUMNS", "BUILT_COLUMNS", "EXPORT_RECORD",
    "PRICE", "RATIO", "EPS",
]
