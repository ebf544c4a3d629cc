"""Published tables in Spark's catalog.

Each publish writes its rows to a new folder under the shared one and then points the table
there, with one change of the catalog. So a reader sees the old table or the new one, never a
half-written mix, and no write touches files that a plan may be reading. A publish that dies
before that change leaves a folder that no reader looks at; repeating it is safe. One writer
per table is assumed.

Anyone can query the tables by name. They last as long as the catalog does: use a session
with a metastore (``enableHiveSupport``) for them to outlast the application. A session that
has read a table before keeps that state of it until ``REFRESH TABLE``.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pemonth.session import new_location


def table_name(path: str) -> str:
    """A catalog name for the table that a job keeps beside its work folder ``path``: readable,
    and the same whenever the job resumes there."""
    tail = re.sub(r"\W+", "_", path.rstrip("/").split("/")[-1]).strip("_")
    return f"{tail}_{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:12]}".lower()


class CatalogTable:
    """The table ``name``. With ``yearly`` it is partitioned by the year of ``date``, and a
    publish may replace some years alone; each year then changes by itself."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType | str, yearly: bool = False):
        self.spark = spark
        self.name = name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.yearly = yearly

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table, without rows, unless it exists."""
        if not self.exists():
            self.publish(self.spark.createDataFrame([], self.schema))

    def read(self, years: set[int] | None = None) -> DataFrame:
        """The table as it is now, or only the given years of it."""
        rows = self.spark.read.table(self.name)
        return (rows if years is None else rows.where(F.col("year").isin(*years))).select(*self.schema.names)

    def publish(self, df: DataFrame, years: set[int] | None = None) -> None:
        """Make ``df`` the table's rows, or with ``years`` those of these years."""
        folder = new_location(self.spark, self.name)
        df = df.select(*self.schema.names)
        if self.yearly:
            self._publish_years(df, folder, years)
        else:
            df.write.parquet(folder)
            if self.exists():
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
            else:
                self._register(folder)
        self.spark.catalog.refreshTable(self.name)

    def _register(self, folder: str) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        parts = ", year INT) USING parquet PARTITIONED BY (year)" if self.yearly else ") USING parquet"
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}{parts} LOCATION '{folder}'")

    def _publish_years(self, df: DataFrame, folder: str, years: set[int] | None) -> None:
        # Rows of a year come together before the write, so that it holds few files; adaptive
        # execution splits a large one again.
        df.withColumn("year", F.year("date")).hint("rebalance", F.col("year")).write.partitionBy("year").parquet(folder)
        files = self.spark.read.schema("date date").parquet(folder).inputFiles()
        written = {int(found.group(1)) for f in files if (found := re.search(r"/year=(\d+)/", f))}
        if not self.exists():
            self._register(folder)
        held = {int(r.partition.split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        for year in sorted(written):
            change = f"PARTITION (year={year}) SET" if year in held else f"ADD PARTITION (year={year})"
            self.spark.sql(f"ALTER TABLE {self.name} {change} LOCATION '{folder}/year={year}'")
        for year in sorted((held if years is None else held & years) - written):
            self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION (year={year})")
