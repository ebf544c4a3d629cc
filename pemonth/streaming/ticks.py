"""Prints that keep landing: maintained monthly bars and incremental refresh.

The stream keeps one row of state for each print (ticker, seq): the copy of it that
counts so far, and the months that its copies lie in. Each micro-batch then

1. gets the new state of the prints it brought copies of, and writes it once for each of
   their months under ``<work>/counted/year=<year>/batch_id=<id>``, overwriting that
   batch's folders, so a retried batch writes the same files;
2. recomputes the bars of exactly those months from what is written for them, and upserts
   them. Of a print's rows in a month the newest counts, and only if that copy lies there.

So the work of a batch follows the batch and the months it touches, not the history. No
watermark is set: a print landed years late still corrects its month, and a (ticker, seq)
counts once whatever batches and months its copies land in. The streaming checkpoint holds
the state and which files were consumed, so a restart neither loses nor repeats prints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from pemonth.functions import month_start
from pemonth.operators import bars as bar_ops, valuation
from pemonth.params import RunParams
from pemonth.plans import refresh
from pemonth.schemas import BARS, TICKS, VALUATIONS
from pemonth.session import materialize, new_location, read_written, rewrite
from pemonth.sources.landed import ANY_AGE, BATCH_BYTES
from pemonth.sources.store import CatalogTable, table_name

KEY = ["ticker", "date"]
COUNTED_PRINTS = StructType(TICKS.fields + [
    StructField("place", IntegerType()), StructField("month", DateType()), StructField("year", IntegerType()), StructField("batch_id", LongType())])
STATE_STORE = {
    # Keeps state on the executors' disks: there is a row for each print, too many for their heaps.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # To count its rows, the store would look up each print once more when it writes it.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_tick_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed print files as a stream (oldest files first), in batches of at most
    ``BATCH_BYTES``, or of ``files_per_batch`` files where that is given."""
    reader = spark.readStream.schema(TICKS).option("latestFirst", False).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def running_copies(prints: DataFrame) -> DataFrame:
    """For each (ticker, seq) the copy that counts, as in ``counted_prints``, and the months
    of all its copies. Over a stream this is the state; the calendar bounds a row's size,
    however often a print is delivered."""
    best = F.max(F.struct("landed_at", "price", "volume", "ts")).alias("c")
    return prints.groupBy("ticker", "seq").agg(best, F.collect_set(month_start(F.to_date("ts"))).alias("months"))


class CountedPrints:
    """The counted copies that batches have changed, kept as Parquet under
    ``counted/year=<year>/batch_id=<id>``, each once for every month of its print, with
    that month's ``place`` among them.

    The tasks that hold the state write its changes themselves, sorted by month. So a batch
    is written once and not shuffled again, and recomputing a month lists only that year's
    folders and skips other months' pages by their statistics."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.path = f"{work.rstrip('/')}/counted"

    def add(self, copies: DataFrame, batch_id: int) -> None:
        """Write one batch; a retried batch overwrites exactly its own folders."""
        # Nothing here may read the batch a second time, since that would update the state twice.
        month = F.posexplode("months").alias("place", "month")
        rows = copies.select("ticker", "c.ts", "seq", "c.price", "c.volume", "c.landed_at", month) \
            .select("*", F.year("month").alias("year"), F.lit(batch_id).alias("batch_id"))
        (rows.sortWithinPartitions("year", "batch_id", "month", "ticker").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "batch_id").parquet(self.path))

    def all(self) -> DataFrame | None:
        """Everything written, or None before the first batch."""
        return read_written(self.spark, self.path, COUNTED_PRINTS)

    def prints_of(self, batch_id: int) -> DataFrame:
        """The counted copies that a batch changed, each print once."""
        return self.all().where((F.col("batch_id") == batch_id) & (F.col("place") == 0))

    def touched_by(self, batch_id: int) -> DataFrame:
        """The (ticker, date) keys of the months whose bars a batch can change."""
        return self.all().where(F.col("batch_id") == batch_id).select("ticker", F.col("month").alias("date")).distinct()

    def of(self, keys: DataFrame, months: list) -> DataFrame:
        """What is written for the given (ticker, date) keys, reading only the folders of
        the years of ``months`` (the distinct months among the keys)."""
        paths = [f"{self.path}/year={y}" for y in sorted({m.year for m in months})]
        rows = self.spark.read.schema(COUNTED_PRINTS).option("basePath", self.path).parquet(*paths) \
            .where(F.col("month").isin(list(months)))
        return rows.join(keys.select("ticker", F.col("date").alias("month")), ["ticker", "month"], "left_semi")


def upsert_months(current: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the touched (ticker, month) rows of ``current`` with ``fresh``.
    A touched month whose prints are all unusable disappears."""
    return current.join(touched, KEY, "left_anti").unionByName(fresh.select(*current.columns))


def bars_table(spark: SparkSession, path: str) -> CatalogTable:
    """The maintained bars table of the job at ``path``, partitioned by year."""
    return CatalogTable(spark, table_name(path), BARS, yearly=True)


def maintain_monthly_bars(spark: SparkSession, source: str, work: str, table: CatalogTable,
                          files_per_batch: int | None = None, window: RunParams | None = None,
                          after_batch: Callable[[], None] | None = None) -> DataFrame:
    """Run the bars maintainer over everything landed now (``availableNow``),
    then return the bars table. Restarting with the same ``work`` folder resumes.

    With ``window`` only prints in that run's price window count. Which copy of a print
    counts then depends on the window, so each window has its own state below ``work``,
    needs its own ``table`` and first reads the prints landed before again. ``after_batch``
    is called once the table holds a batch.

    The state is split into ``spark.sql.shuffle.partitions`` parts, as set on the first run."""
    if window is not None:
        work = f"{work.rstrip('/')}/{window.window_start}-{window.as_of}"
    counted = CountedPrints(spark, work)
    scratch = new_location(spark, "touched")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted.add(batch, batch_id)
        if table.exists():
            touched = rewrite(counted.touched_by(batch_id), scratch)
            # Distinct months are bounded by the calendar, not by the data.
            months = [r.date for r in touched.select("date").distinct().collect()]
            if months:
                # Only the years this batch touched are read and rewritten.
                years = {m.year for m in months}
                fresh = bar_ops.monthly_bars(counted.of(touched, months)).join(touched, KEY, "left_semi")
                table.publish(upsert_months(table.read(years), fresh, touched), years)
        else:  # nothing was written before, so each print has its one copy already
            table.publish(bar_ops.rollup_months(counted.prints_of(batch_id)))
        if after_batch:
            after_batch()

    if not table.exists() and counted.all() is not None:
        table.publish(bar_ops.monthly_bars(counted.all()))
    prints = read_tick_stream(spark, source, files_per_batch)
    copies = running_copies(prints if window is None else bar_ops.window_prints(prints, window))
    query = (copies.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{work}/_stream").trigger(availableNow=True))
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        running = query.start()  # takes its settings along
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    running.awaitTermination()
    if not table.exists():
        table.create()
    return table.read()


def incremental_refresh(spark: SparkSession, source: str, work: str, table: CatalogTable,
                        inputs: refresh.RunInputs, params: RunParams, initial: DataFrame | None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the stored valuation table current from landing prints.

    Each batch brings the bars of the price window up to date, builds the valuation
    rows from them and the run's ratios, quarantines rows that break table constraints
    and merges the rest into ``initial``, the table as it was before the stream began
    (pass the same one on every run). So a month that lost its last usable print goes
    back to what it was, and rows keep the ids that earlier batches gave them. A run
    without new prints still merges once, as replies may have landed. The table then
    equals one monthly refresh over the same inputs."""
    bars = bars_table(spark, f"{work}/bars-{params.window_start}-{params.as_of}")
    ratios = materialize(refresh.ratios_for_run(inputs, params), "ratios")
    listed = inputs.listings.select("ticker").distinct()
    before = initial if initial is not None else spark.createDataFrame([], VALUATIONS)
    run_dir = new_location(spark, "refresh")
    merges = 0

    def merge() -> None:
        nonlocal merges
        built = valuation.valuation_table(bars.read().join(listed, "ticker", "left_semi"), ratios, params)
        refresh.write_validated(spark, built, table, before, run_dir, rebase=True, export=False, report=False)
        merges += 1

    maintain_monthly_bars(spark, source, work, bars, files_per_batch, window=params, after_batch=merge)
    if not merges:
        merge()
    return table.read()
