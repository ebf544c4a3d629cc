"""The monthly refresh: build, validate, upsert, export, report.

    prices (prints or vendor bars) --+
    published / fallback history ----+--> overlay --> attach --> EPS, provenance
    snapshot replies (live ratio) ---+                              |
                                               constraint check ----+--> quarantine
                                                                    |
                      stored table (as it is now) -- keyed upsert +--> its next state

Bars and built rows are written once as Parquet in the shared folder
(``materialize``), which cuts the lineage: the emptiness check, the constraint
check, the upsert, the export and the report all read that copy instead of
re-scanning the prints, and a lost executor recomputes from it, not from the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pemonth.functions import utc_instant
from pemonth.operators import analytics, bars as bar_ops, ratios, snapshots, store, valuation
from pemonth.params import RunParams
from pemonth.schemas import EXPORT_RECORD, VALUATIONS
from pemonth.session import materialize, new_location, rewrite
from pemonth.sources.landed import Landed
from pemonth.sources.store import CatalogTable, table_name


@dataclass
class RunInputs:
    """The landed inputs of one run, already restricted to what the run may see."""
    listings: DataFrame
    ticks: DataFrame
    vendor_bars: DataFrame
    ratio_history: DataFrame
    ratio_fallback: DataFrame
    responses: DataFrame

    @classmethod
    def landed(cls, spark: SparkSession, root: str, tickers: list[str] | None = None) -> "RunInputs":
        """What lies under ``root``, for all instruments or only ``tickers``; without a list,
        the comma-separated session setting ``pemonth.tickers`` decides."""
        t = Landed(spark, root)
        inputs = cls(t.listings, t.ticks, t.vendor_bars, t.ratio_history, t.ratio_fallback, t.responses)
        chosen = tickers if tickers is not None else [x for x in (spark.conf.get("pemonth.tickers", None) or "").split(",") if x]
        return inputs.only(chosen) if chosen or tickers is not None else inputs

    def only(self, tickers: list[str]) -> "RunInputs":
        """The inputs of a run for a few instruments. The list reaches the scans, which skip
        the row groups of all others where files are sorted by ticker. Replies name many
        instruments each and are matched with the listings that are left."""
        chosen = F.col("ticker").isin(list(tickers))
        return RunInputs(self.listings.where(chosen), self.ticks.where(chosen), self.vendor_bars.where(chosen),
                         self.ratio_history.where(chosen), self.ratio_fallback.where(chosen), self.responses)

    def seen_at(self, run_ts) -> "RunInputs":
        """Only prints landed and replies fetched at or before ``run_ts``."""
        cut = utc_instant(run_ts)
        return RunInputs(
            self.listings, self.ticks.where(F.col("landed_at") <= cut), self.vendor_bars,
            self.ratio_history, self.ratio_fallback, self.responses.where(F.col("fetched_at") <= cut))


def ratios_for_run(inputs: RunInputs, params: RunParams, history: DataFrame | None = None) -> DataFrame:
    """History with the run's live ratios laid over it (``history`` may be
    given when several runs share one history)."""
    if history is None:
        history = ratios.ratio_history_load(inputs.ratio_history, inputs.ratio_fallback)
    live = snapshots.live_ratio_snapshot(inputs.responses, inputs.listings, params)
    return valuation.overlay_live(history, live)


def bars_for_run(inputs: RunInputs, params: RunParams, prices: str = "prints",
                 bounded_below: bool = True) -> DataFrame:
    """Monthly bars of the run, checkpointed; fails when the window is empty."""
    if prices == "prints":
        # The rollup is written first and the listing filter applied to that
        # copy, so the prints never meet the listings, however many there are.
        rolled = materialize(bar_ops.monthly_bars(bar_ops.window_prints(inputs.ticks, params, bounded_below)), "bars")
        b = rolled.join(inputs.listings.select("ticker").distinct(), "ticker", "left_semi")
    elif prices == "vendor":
        b = materialize(bar_ops.vendor_window(bar_ops.normalize_bars(inputs.vendor_bars, inputs.listings), params),
                        "bars")
    else:
        raise ValueError(f"unknown price source {prices!r}")
    return bar_ops.require_rows(b, "price bar")


def build_rows(inputs: RunInputs, params: RunParams, prices: str = "prints", bounded_below: bool = True,
               history: DataFrame | None = None, bars: DataFrame | None = None) -> DataFrame:
    """The valuation rows the run writes (eleven columns). ``bars`` may be given when
    several runs were rolled up together."""
    b = bars_for_run(inputs, params, prices, bounded_below) if bars is None else bar_ops.require_rows(bars, "price bar")
    return valuation.valuation_table(b, ratios_for_run(inputs, params, history), params)


def records_export(built: DataFrame, path: str, batch_size: int = 500) -> DataFrame:
    """Write built rows as JSON Lines, at most ``batch_size`` records per file,
    every key present and NULLs explicit; returns the records read back."""
    rec = store.sanitize_nulls(built).select(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "ticker", "open", "high", "low", "close", "volume",
        "pe_ratio", "eps_ttm", "pe_source",
        F.date_format(F.convert_timezone(None, F.lit("UTC"), "updated_at"),
                      "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("updated_at"),
    )
    (rec.write.mode("overwrite").option("ignoreNullFields", False)
        .option("maxRecordsPerFile", batch_size).json(path))
    return built.sparkSession.read.schema(EXPORT_RECORD).json(path)


@dataclass
class RunResult:
    table: DataFrame
    quarantine: DataFrame
    report: DataFrame
    records: DataFrame | None
    run_dir: str


def write_validated(spark: SparkSession, built: DataFrame, target: CatalogTable, initial: DataFrame | None,
                    run_dir: str, keep_known_ratio: bool = False, replace: bool = False,
                    export: bool = True, report: bool = True, rebase: bool = False) -> RunResult:
    """Check, quarantine, convert and merge built rows; publish them.

    Rows are merged into ``target`` as it is, or with ``rebase`` into
    ``initial`` again, keeping the ids that ``target`` has given."""
    built = rewrite(built, f"{run_dir}/built")
    violations = rewrite(store.constraint_violations(built), f"{run_dir}/violations")
    bad = store.quarantined_rows(built, violations)
    bad.write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    passing = store.passing_rows(built, violations)
    updates = store.conform_to_table(passing, keep_raw_close=keep_known_ratio)
    if replace:
        merged = store.assign_new_ids(updates.withColumn("id", F.lit(None).cast("long")), 0)
        merged = merged.select(*[f.name for f in VALUATIONS.fields])
    else:
        newest = target.read() if target.exists() else None
        current = initial if rebase or newest is None else newest
        if current is None:
            current = spark.createDataFrame([], VALUATIONS)
        merged = store.keyed_upsert(current, updates, keep_known_ratio=keep_known_ratio,
                                    given=newest if rebase else None)
    target.publish(merged)
    figures = None
    if report:
        analytics.refresh_report(built).write.mode("overwrite").parquet(f"{run_dir}/report")
        figures = spark.read.parquet(f"{run_dir}/report")
    records = records_export(passing, f"{run_dir}/records") if export else None
    return RunResult(target.read(), spark.read.parquet(f"{run_dir}/quarantine"), figures, records, run_dir)


def monthly_refresh(spark: SparkSession, inputs: RunInputs, target: CatalogTable,
                    params: RunParams, initial: DataFrame | None = None, prices: str = "prints",
                    keep_known_ratio: bool = False, export: bool = True, report: bool = True,
                    history: DataFrame | None = None, bars: DataFrame | None = None) -> RunResult:
    """One monthly run into ``target``; ``initial`` seeds an empty target."""
    run_dir = new_location(spark, "run")
    built = build_rows(inputs, params, prices, history=history, bars=bars)
    return write_validated(spark, built, target, initial, run_dir, keep_known_ratio, export=export, report=report)


def full_history_rebuild(spark: SparkSession, inputs: RunInputs, target: CatalogTable,
                         params: RunParams) -> RunResult:
    """Rebuild from every usable print up to as_of (no lower bound) and replace
    the stored table; the old table is not read, so keys only in it disappear."""
    run_dir = new_location(spark, "rebuild")
    built = build_rows(inputs, params, "prints", bounded_below=False)
    return write_validated(spark, built, target, None, run_dir, replace=True, export=False)


def replay_months(spark: SparkSession, inputs: RunInputs, target: CatalogTable, initial: DataFrame,
                  run_dates: list[dt.date], params: RunParams) -> list[tuple[dt.datetime, DataFrame]]:
    """Run the monthly refresh for each date in order on the previous result,
    each run seeing only data landed by its run time. Returns every run's time and the
    table as it left it. The prints are read once for all runs."""
    times = [dt.datetime(d.year, d.month, d.day, 6, 0, tzinfo=dt.timezone.utc) for d in run_dates]
    runs = [params.with_as_of(d, ts) for d, ts in zip(run_dates, times)]
    listed = inputs.listings.select("ticker").distinct()
    bars = materialize(bar_ops.bars_of_runs(inputs.ticks, runs).join(listed, "ticker", "left_semi"), "bars-of-runs")
    # The ratio files are seen whole by every run, so their history is shared.
    history = materialize(ratios.ratio_history_load(inputs.ratio_history, inputs.ratio_fallback), "history")
    tables = []
    for k, (ts, run) in enumerate(zip(times, runs)):
        monthly_refresh(spark, inputs.seen_at(ts), target, run, initial=initial, export=False, report=False,
                        history=history, bars=bars.where(F.col("run") == k).drop("run"))
        tables.append((ts, target.read()))
    return tables


def stored_table(spark: SparkSession, name: str) -> CatalogTable:
    """The stored valuation table of that name in the catalog."""
    return CatalogTable(spark, name, VALUATIONS)


def store_for(spark: SparkSession, purpose: str) -> CatalogTable:
    """A stored valuation table of its own for one run."""
    return stored_table(spark, table_name(new_location(spark, purpose)))
