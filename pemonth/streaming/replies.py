"""Snapshot replies that keep landing: the maintained live P/E table, and alerts when a
live P/E breaks its instrument's record.

Each micro-batch quarantines the replies that are unusable or unparseable (with
their reason), reduces the rest to the newest reply per (ticker, UTC month)
within the batch, and merges that into the held table, where a row is replaced
only by a reply fetched later (latest fetched_at, then larger resp_id). Alerts
keep the earliest reply that broke a record instead. Both merges are
order-independent, so batch sizes, late arrivals and restarts do not change the
end state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pemonth.functions import utc_month
from pemonth.operators import snapshots
from pemonth.schemas import RESPONSES
from pemonth.session import read_written
from pemonth.sources.landed import ANY_AGE, BATCH_BYTES
from pemonth.sources.store import CatalogTable

KEY = ["ticker", "date"]
HELD = "ticker string, date date, pe_ratio double, pe_source string, resp_id bigint, fetched_at timestamp"
ALERTS = "ticker string, date date, record string, resp_id bigint, fetched_at timestamp, pe_ratio double, previous decimal(8,2)"


def read_reply_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSES).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def newest_held(rows: DataFrame) -> DataFrame:
    """Per (ticker, month), the row of the newest reply."""
    best = F.max_by(F.struct("pe_ratio", "pe_source", "resp_id", "fetched_at"), F.struct("fetched_at", "resp_id"))
    return rows.groupBy(*KEY).agg(best.alias("w")).select(*KEY, "w.*")


def earliest_alert(rows: DataFrame) -> DataFrame:
    """Per (ticker, month, record), the first reply that broke the record."""
    first = F.min_by(F.struct("resp_id", "fetched_at", "pe_ratio", "previous"), F.struct("fetched_at", "resp_id"))
    return rows.groupBy(*KEY, "record").agg(first.alias("w")).select(*KEY, "record", "w.*")


def record_breaks(quotes: DataFrame, table: DataFrame) -> DataFrame:
    """Quotes above or below every positive ratio that ``table`` holds for their ticker
    before their month. Quotes without such a past break no record."""
    quotes = quotes.where("pe_ratio > 0").withColumn("date", utc_month("fetched_at"))
    past = table.where("pe_ratio > 0").select("ticker", F.col("date").alias("then"), F.col("pe_ratio").alias("ratio"))
    # Months meet months here: the past of each quoted month, not of each quote.
    extremes = quotes.select(*KEY).distinct().join(past, "ticker").where("then < date") \
        .groupBy(*KEY).agg(F.max("ratio").alias("top"), F.min("ratio").alias("bottom"))
    high = F.col("pe_ratio") > F.col("top").cast("double")
    low = F.col("pe_ratio") < F.col("bottom").cast("double")
    return quotes.join(extremes, KEY).where(high | low).select(
        *KEY, F.when(high, "high").otherwise("low").alias("record"), "resp_id", "fetched_at", "pe_ratio",
        F.when(high, F.col("top")).otherwise(F.col("bottom")).alias("previous"))


def _maintain(stream: DataFrame, table: CatalogTable, checkpoint: str,
              found: Callable[[DataFrame, int], DataFrame], reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge what is ``found`` in each batch into ``table`` until all landed files are read."""
    if not table.exists() and read_written(stream.sparkSession, f"{checkpoint}/commits", "value string", "text") is not None:
        raise RuntimeError(f"{table.name} is gone from the catalog, but {checkpoint} has read replies into it; start from a new folder")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = found(batch, batch_id)
        table.publish(reduce(table.read().unionByName(fresh) if table.exists() else fresh))

    stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()
    table.create()
    return table.read()


def maintain_live_ratios(spark: SparkSession, source: str, work: str, table: CatalogTable,
                         listings: DataFrame, files_per_batch: int | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    def found(batch: DataFrame, batch_id: int) -> DataFrame:
        snapshots.classified(batch).where(F.col("reason") != "ok").drop("entries") \
            .write.mode("overwrite").parquet(f"{work}/quarantine/batch_id={batch_id}")
        return snapshots.snapshot_ratio_extract(batch, listings).withColumn("date", utc_month("fetched_at"))

    stream = read_reply_stream(spark, source, files_per_batch)
    held = _maintain(stream, table, checkpoint or f"{work}/_stream", found, newest_held)
    return held.select(*KEY, "pe_ratio", "pe_source", "resp_id")


def maintain_record_alerts(spark: SparkSession, source: str, work: str, table: CatalogTable,
                           listings: DataFrame, valuations: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """One alert for each ticker, month and record ('high' or 'low') that a live ratio broke,
    with the stored ratio that held the record before."""
    def found(batch: DataFrame, batch_id: int) -> DataFrame:
        return record_breaks(snapshots.snapshot_ratio_extract(batch, listings), valuations)

    stream = read_reply_stream(spark, source, files_per_batch)
    return _maintain(stream, table, f"{work}/_stream", found, earliest_alert)
