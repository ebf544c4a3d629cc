"""Published P/E history as CSV files, one file per instrument.

Each file has a header naming at least ``date``, ``pe_ratio`` and
``pe_source``; the fields are picked by name and kept as text, so the history
stage does all parsing and validation. Line numbers are kept exactly (the
header is line 1), because a date repeated later in a file restates it.

A file is read whole and parsed by Python's csv module, which keeps quoted line
breaks and any number of columns. A history file holds one instrument's months,
so a file is small and bounded; Spark spreads the files across tasks.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ("date", "pe_ratio", "pe_source")


def ticker_from_name(name_col, suffix: str = ".csv"):
    """The instrument code from a file name (URL-decoded, ``+`` kept as is),
    without its suffix."""
    decoded = F.url_decode(F.regexp_replace(name_col, r"\+", "%2B"))
    return F.regexp_replace(decoded, f"{suffix.replace('.', '[.]')}$", "")


def _records(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in files:
        rows = []
        for ticker, text in zip(batch["ticker"], batch["value"]):
            reader = csv.reader(io.StringIO(text, newline=""))
            header = [name.strip() for name in next(reader, [])]
            places = [header.index(name) if name in header else None for name in FIELDS]
            line = reader.line_num + 1
            for record in reader:
                if record:
                    taken = [record[k] or None if k is not None and k < len(record) else None for k in places]
                    rows.append((ticker, line, *(taken if None not in places else [None] * len(FIELDS))))
                line = reader.line_num + 1
        yield pd.DataFrame(rows, columns=["ticker", "line_no", *FIELDS])


def write_ratio_files(ratios: DataFrame, path: str) -> None:
    """One CSV file for each ticker, in a folder ``ticker=<code>``, dates ascending.
    Ratios are plain decimals without exponent that read back as the same number."""
    plain = F.call_function("format_number", F.col("pe_ratio"), F.lit("0." + "#" * 340))
    rows = ratios.select("ticker", F.date_format("date", "yyyy-MM-dd").alias("date"), plain.alias("pe_ratio"), "pe_source")
    (rows.repartition("ticker").sortWithinPartitions("ticker", "date").write.partitionBy("ticker")
         .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


def read_ratio_files(spark: SparkSession, path: str, suffix: str = ".csv", in_folders: bool = False) -> DataFrame:
    """Rows ``ticker, line_no, date, pe_ratio, pe_source`` from CSV files under
    ``path`` (a folder or glob), each named for its instrument; with ``in_folders``
    each lies in a folder ``ticker=<code>`` instead. An empty field is NULL. A file
    whose header lacks one of the three fields is unreadable as a history: its lines
    come with all three fields NULL, so the history stage finds no valid row in it
    and falls back."""
    if in_folders:
        files = spark.read.schema("value string, ticker string").text(path, wholetext=True)
    else:
        name = ticker_from_name(F.col("_metadata.file_name"), suffix)
        files = spark.read.text(path, wholetext=True).select(name.alias("ticker"), "value")
    return files.select("ticker", "value").mapInPandas(_records, "ticker string, line_no long, date string, pe_ratio string, pe_source string")
