"""Read landed tables with their fixed schemas.

A landed table is a Parquet file or folder named ``<root>/<name>.parquet``.
Reading with an explicit schema skips schema inference, drops extra columns at
the scan (column pruning) and keeps filters pushed down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pemonth.schemas import LANDED

#: How far behind the newest file a stream still reads one. Spark's own limit is a week, and
#: copied files keep their old timestamps.
ANY_AGE = "36500d"

#: Input bytes one stream batch takes at most (at least one file). It bounds what a first run over
#: years of files holds at once; the rest follows in the next batches.
BATCH_BYTES = 256 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str, with_row_identity: bool = False) -> DataFrame:
    """One landed table, read with its fixed schema. ``with_row_identity`` adds
    ``_file`` and ``_row`` (the file and row position of each row), which tell
    identical rows apart without any extra pass over the data."""
    df = spark.read.schema(LANDED[name]).parquet(table_path(root, name))
    if with_row_identity:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return df


class Landed:
    """Lazy accessors for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return read_landed(self.spark, self.root, name)
        raise AttributeError(name)
