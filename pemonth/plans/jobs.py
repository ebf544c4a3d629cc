"""One function per question or job, each taking (spark, root).

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``).
Run parameters come from ``RunParams.from_session`` (the ``pemonth.*``
settings, else the defaults in ``pemonth.params``). Functions that write
(upserts, exports, streams) put their output in a fresh folder under the
session's shared checkpoint folder and return what they published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pemonth.functions import utc_instant
from pemonth.operators import analytics, bars as bar_ops, long_run, ratios, snapshots, store, valuation
from pemonth.params import RunParams
from pemonth.plans import refresh
from pemonth.session import materialize, new_location
from pemonth.sources.landed import Landed, read_landed
from pemonth.sources.ratio_files import write_ratio_files


def _p(spark: SparkSession) -> RunParams:
    return RunParams.from_session(spark)


def _order(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*cols)


# ------------------------------------------------------------------ prices

def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Monthly open, high, low, close and volume per ticker from every print (repeats counted once,
    unusable prices ignored)."""
    return bar_ops.monthly_bars(Landed(spark, root).ticks)


def price_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars of listed tickers from prints in the trailing window ending at as_of; fails when
    the window holds no usable print."""
    return refresh.bars_for_run(refresh.RunInputs.landed(spark, root), _p(spark))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean vendor monthly bars: month in the exchange's zone, NaN as NULL, whole volume, one bar
    per month."""
    t = Landed(spark, root)
    return bar_ops.normalize_bars(t.vendor_bars, t.listings)


def tick_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every print the price stage does not count, with its reason (repeat, bad_price, unlisted,
    outside_window), written apart."""
    t = Landed(spark, root)
    ticks = read_landed(spark, root, "ticks", with_row_identity=True)
    path = new_location(spark, "tick-quarantine")
    bar_ops.tick_quarantine(ticks, t.listings, _p(spark)).write.parquet(path)
    return spark.read.parquet(path)


def vendor_bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor bar normalization does not take, with its reason (unlisted, superseded), written apart."""
    t = Landed(spark, root)
    vendor = read_landed(spark, root, "vendor_bars", with_row_identity=True)
    path = new_location(spark, "vendor-quarantine")
    bar_ops.vendor_bar_quarantine(vendor, t.listings).write.parquet(path)
    return spark.read.parquet(path)


def bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Bars rolled up from prints against the vendor's bars, month by month, with the close
    difference in percent."""
    t = Landed(spark, root)
    vendor = bar_ops.normalize_bars(t.vendor_bars, t.listings)
    return analytics.bar_reconciliation(bar_ops.monthly_bars(t.ticks), vendor)


def late_print_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each month's bar as its scheduled run saw it against the bar from all prints landed since."""
    return bar_ops.late_print_impact(Landed(spark, root).ticks)


def touched_months(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-months that received prints since the previous run, late corrections to old months flagged."""
    params = _p(spark)
    touched = analytics.touched_months(Landed(spark, root).ticks, utc_instant(params.previous_run))
    return touched.withColumn("late", F.col("date") < F.lit(params.month))


# ------------------------------------------------------------------ ratios

def clean_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Published ratio lines whose date and ratio both parse; dates as written, repeats kept."""
    return ratios.clean_ratios(Landed(spark, root).ratio_history)


def ratio_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, its cleaned published history when the file is usable, else its fallback history."""
    t = Landed(spark, root)
    return ratios.ratio_history_load(t.ratio_history, t.ratio_fallback)


def ratio_source_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, which history the run uses (primary, fallback, none), why, and the counts behind it."""
    t = Landed(spark, root)
    return ratios.ratio_source_verdict(t.ratio_history, t.ratio_fallback, t.listings)


def ratio_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Published lines the history stage drops, with their reason, written apart."""
    path = new_location(spark, "ratio-quarantine")
    ratios.ratio_quarantine(Landed(spark, root).ratio_history).write.parquet(path)
    return spark.read.parquet(path)


def ratio_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Published months that occur more than once, with the first and the kept value."""
    return ratios.ratio_restatements(Landed(spark, root).ratio_history)


def ratio_history_extend(spark: SparkSession, root: str) -> DataFrame:
    """The run's ratio history plus the live ratios of finished months it lacks, also written as one
    CSV file per ticker for later runs to load."""
    t = Landed(spark, root)
    live = snapshots.monthly_live_ratios(t.responses, t.listings)
    history = materialize(ratios.ratio_history_load(t.ratio_history, t.ratio_fallback), "history")
    extended = materialize(ratios.ratio_history_extend(history, live, _p(spark).month), "extended-history")
    write_ratio_files(extended, new_location(spark, "ratio-files"))
    return extended


def ratio_source_drift(spark: SparkSession, root: str) -> DataFrame:
    """Months with both a published and a fallback ratio, and how far the published one drifts in percent."""
    t = Landed(spark, root)
    return ratios.ratio_source_drift(t.ratio_history, t.ratio_fallback)

# ------------------------------------------------------------------ live ratios

def usable_responses(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot replies with no HTTP error and a JSON or script content type."""
    return snapshots.usable_responses(Landed(spark, root).responses)


def snapshot_ratio_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per usable reply and listed instrument it mentions, the first usable ratio under the field aliases."""
    t = Landed(spark, root)
    return snapshots.snapshot_ratio_extract(t.responses, t.listings)


def live_ratio_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's live ratio from the newest reply fetched in the as_of month up to the run time."""
    t = Landed(spark, root)
    return snapshots.live_ratio_snapshot(t.responses, t.listings, _p(spark))


def monthly_live_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The live ratio series: per ticker and UTC month, the newest reply's ratio."""
    t = Landed(spark, root)
    return snapshots.monthly_live_ratios(t.responses, t.listings)


def response_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every reply classified: usable, reason, entries, instruments matched and valued."""
    t = Landed(spark, root)
    return snapshots.response_audit(t.responses, t.listings)


def unmatched_names(spark: SparkSession, root: str) -> DataFrame:
    """Names in the replies that match no listed symbol, with the ticker probably meant."""
    t = Landed(spark, root)
    return snapshots.unmatched_names(t.responses, t.listings)


def overlay_live(spark: SparkSession, root: str) -> DataFrame:
    """The run's ratio history with the live current-month ratios laid over it."""
    return refresh.ratios_for_run(refresh.RunInputs.landed(spark, root), _p(spark))


def live_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Where the live ratio replaced or added the current month, with the value it displaced."""
    t = Landed(spark, root)
    history = ratios.ratio_history_load(t.ratio_history, t.ratio_fallback)
    live = snapshots.live_ratio_snapshot(t.responses, t.listings, _p(spark))
    return valuation.live_overrides(history, live)


def live_capture_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and UTC month: usable replies fetched, replies that mentioned it, replies that valued it."""
    t = Landed(spark, root)
    return snapshots.live_capture_rate(t.responses, t.listings)

# ------------------------------------------------------------------ build stage

def valuation_table(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: the run's monthly rows with ratio, implied EPS, provenance and run timestamp."""
    return refresh.build_rows(refresh.RunInputs.landed(spark, root), _p(spark))


def run_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's five newest built rows, oldest first."""
    built = valuation_table(spark, root)
    return _order(analytics.newest_rows(built, 5), "ticker", "date")


def unmatched_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Ratio rows that attach to no bar (mid_month or no_bar), so they never reach the table."""
    inputs = refresh.RunInputs.landed(spark, root)
    params = _p(spark)
    bars = refresh.bars_for_run(inputs, params)
    return valuation.unmatched_ratios(refresh.ratios_for_run(inputs, params), bars)


def monthly_valuation_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Bars from all prints with their history ratio, implied EPS and the change against a year earlier."""
    t = Landed(spark, root)
    history = ratios.ratio_history_load(t.ratio_history, t.ratio_fallback)
    # The bars meet themselves a year on; written once, the prints are rolled up once.
    return valuation.monthly_valuation_yoy(materialize(bar_ops.monthly_bars(t.ticks), "bars"), history)


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """The run's figures per ticker: bars, ratio coverage, first and last month, missing months,
    rows per source."""
    return analytics.refresh_report(valuation_table(spark, root))


def records_export(spark: SparkSession, root: str) -> DataFrame:
    """The built rows written as JSON Lines files of at most 500 records, read back."""
    return refresh.records_export(valuation_table(spark, root), new_location(spark, "records"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Built rows of the vendor-bar run that the stored table would refuse, one row per rule and column."""
    inputs = refresh.RunInputs.landed(spark, root)
    built = refresh.build_rows(inputs, _p(spark), prices="vendor")
    return store.constraint_violations(built)


# ------------------------------------------------------------------ write stage

def _landed_store(spark: SparkSession, root: str):
    return Landed(spark, root).valuations


def valuation_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Validate the run's rows, quarantine what breaks constraints, upsert the rest into the stored table."""
    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    return refresh.monthly_refresh(spark, inputs, target, _p(spark), initial=_landed_store(spark, root),
                                   export=False).table


def keyed_upsert_keep_known_ratio(spark: SparkSession, root: str) -> DataFrame:
    """The upsert, keeping a stored ratio (and recomputing EPS) where the update has none."""
    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    return refresh.monthly_refresh(spark, inputs, target, _p(spark), initial=_landed_store(spark, root),
                                   keep_known_ratio=True, export=False).table


def monthly_valuation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly run: build, validate, upsert, export records and write the run report."""
    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    return refresh.monthly_refresh(spark, inputs, target, _p(spark), initial=_landed_store(spark, root)).table


def vendor_bar_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The monthly run with prices from the vendor's monthly bars instead of prints."""
    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    return refresh.monthly_refresh(spark, inputs, target, _p(spark), initial=_landed_store(spark, root),
                                   prices="vendor", export=False).table


def full_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the stored table from every landed print up to as_of and replace it whole."""
    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    return refresh.full_history_rebuild(spark, inputs, target, _p(spark)).table


def sql_store_publish(spark: SparkSession, root: str, name: str = "monthly_valuations") -> DataFrame:
    """Keep the stored table in the catalog with its two views, run the monthly refresh into it, and
    let another session compare the views by name: year-over-year rows, the newest ones marked."""
    target = refresh.stored_table(spark, name)
    target.create()
    latest, yoy = analytics.create_views(spark, name)
    target.publish(_landed_store(spark, root))
    refresh.monthly_refresh(spark, refresh.RunInputs.landed(spark, root), target, _p(spark), export=False)
    reader = spark.newSession()
    return reader.sql(f"""
        SELECT y.ticker, y.date, y.price, y.pe_current, y.pe_1y_ago, y.pe_change_pct, l.ticker IS NOT NULL AS latest
        FROM {yoy} y LEFT JOIN {latest} l ON l.ticker = y.ticker AND l.date = y.date""")


def upsert_change_set(spark: SparkSession, root: str) -> DataFrame:
    """What the upsert would do to each key (insert, update, unchanged, keep) and which columns change."""
    inputs = refresh.RunInputs.landed(spark, root)
    built = materialize(refresh.build_rows(inputs, _p(spark)), "built")
    updates = store.conform_to_table(store.passing_rows(built, store.constraint_violations(built)))
    return store.change_set(_landed_store(spark, root), updates)


def _replayed(spark: SparkSession, root: str) -> list[tuple[dt.datetime, DataFrame]]:
    inputs = refresh.RunInputs.landed(spark, root)
    target = refresh.store_for(spark, "valuations")
    last = _p(spark).month
    dates = [dt.date(last.year - (1 if m > last.month else 0), m, 1) for m in range(1, 13)]
    dates = sorted(dates)
    return refresh.replay_months(spark, inputs, target, _landed_store(spark, root), dates, _p(spark))


def monthly_run_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the last twelve monthly runs in order, each seeing only data landed by its run time."""
    return _replayed(spark, root)[-1][1]


def valuation_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state that each stored month went through in the replay of the last twelve runs, with the
    run times between which it held."""
    return store.versions([(None, _landed_store(spark, root)), *_replayed(spark, root)])


# ------------------------------------------------------------------ stored-table analytics

def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Each stored month's ratio against the same month a year earlier, with the change in percent."""
    return _order(analytics.yoy_change(_landed_store(spark, root)), "ticker", F.col("date").desc())


def recent_yoy(spark: SparkSession, root: str) -> DataFrame:
    """The 24 newest rows of the year-over-year comparison per ticker."""
    return _order(analytics.recent_yoy(_landed_store(spark, root), 24), "ticker", F.col("date").desc())


def yearly_ratio_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average, lowest and highest ratio per ticker and calendar year."""
    return _order(analytics.yearly_ratio_stats(_landed_store(spark, root)), "ticker", F.col("year").desc())


def ratio_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Each stored month's ratio percentile against the ticker's whole history (0 to 100)."""
    return _order(analytics.ratio_percentile(_landed_store(spark, root)), "ticker", F.col("date").desc())


def approx_ratio_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The same percentile from a per-ticker quantile sketch, within a stated error, for very long series."""
    return _order(analytics.approx_ratio_percentile(_landed_store(spark, root)), "ticker", F.col("date").desc())


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored row per ticker, all columns."""
    return analytics.latest_snapshot(_landed_store(spark, root))


def last_n_months(spark: SparkSession, root: str) -> DataFrame:
    """Close and ratio of each ticker's 12 newest stored months."""
    return _order(analytics.last_n_months(_landed_store(spark, root), 12), "ticker", F.col("date").desc())


def missing_ratio_months(spark: SparkSession, root: str) -> DataFrame:
    """Stored months with a price but no ratio, counted and listed per ticker."""
    return analytics.missing_ratio_months(_landed_store(spark, root))


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Row count, first and last date of each ticker's bars, ratio history and stored rows."""
    t = Landed(spark, root)
    params = _p(spark)
    b = bar_ops.price_history_scan(t.ticks, t.listings, params)
    r = ratios.ratio_history_load(t.ratio_history, t.ratio_fallback)
    return analytics.series_extent(b, r, t.valuations)


def ratio_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored months with a ratio, out of all stored months, per ticker."""
    return analytics.ratio_coverage(_landed_store(spark, root))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per provenance label per ticker, most frequent first."""
    return _order(analytics.source_counts(_landed_store(spark, root)), "ticker", F.col("n").desc())


def implied_eps(spark: SparkSession, root: str) -> DataFrame:
    """Implied EPS recomputed exactly from stored close and ratio, flagging stored values that differ."""
    return analytics.implied_eps(_landed_store(spark, root))


def store_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows breaking the table's own rules: keys, ids, required values, month starts, EPS."""
    return analytics.store_integrity_audit(_landed_store(spark, root))


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing between each ticker's first and last stored month."""
    return analytics.calendar_gaps(_landed_store(spark, root))


def yearly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and year: months expected, stored, and stored with a ratio."""
    return analytics.yearly_coverage(_landed_store(spark, root))


def returns_after_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Price returns over the next one, three and five years, by how dear the month was for its ticker."""
    return analytics.returns_after_valuation(_landed_store(spark, root))


def valuation_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each stored month's ratio against its trailing five-year mean, in standard deviations."""
    return analytics.valuation_bands(Landed(spark, root).valuations)


def market_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Median and combined ratio of all indices and of all equities, month by month."""
    t = Landed(spark, root)
    return analytics.market_valuation(t.valuations, t.listings)


def daily_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Each trading day's close over the newest earnings per share known by then."""
    t = Landed(spark, root)
    return long_run.daily_valuation(t.ticks, t.valuations)


def ten_year_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each stored month's close over the mean earnings of the trailing ten years."""
    return long_run.ten_year_ratio(_landed_store(spark, root))


def price_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each year's price change, split into the change of earnings and that of the ratio, in log points."""
    return long_run.price_change_drivers(_landed_store(spark, root))


def price_declines(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of a fifth or more from a high: peak, lowest month, recovery, and the ratios at both ends."""
    return long_run.price_declines(_landed_store(spark, root))


def valuation_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the newest stored row with percentile, year-over-year change and the year's average."""
    return analytics.valuation_dashboard(_landed_store(spark, root))


# ------------------------------------------------------------------ streams

def _stream_source(root: str, name: str) -> str:
    """A landed table as a file-stream source (a file or a folder of files). A stream takes a
    single file only by a pattern; this one matches the exact name."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def streaming_monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the monthly bars from a stream of landing prints (late and repeated prints included)."""
    from pemonth.streaming.ticks import bars_table, maintain_monthly_bars

    work = new_location(spark, "bars-stream")
    table = bars_table(spark, f"{work}/bars")
    return maintain_monthly_bars(spark, _stream_source(root, "ticks"), work, table)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep the stored table current from a stream of landing prints, upserting the months each
    batch touches."""
    from pemonth.streaming.ticks import incremental_refresh as run_stream

    work = new_location(spark, "refresh-stream")
    target = refresh.store_for(spark, "valuations")
    inputs = refresh.RunInputs.landed(spark, root)
    return run_stream(spark, _stream_source(root, "ticks"), work, target, inputs, _p(spark),
                      initial=_landed_store(spark, root))


def streaming_live_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the live ratio per ticker and month from a stream of landing replies, quarantining
    bad ones."""
    from pemonth.sources.store import CatalogTable, table_name
    from pemonth.streaming.replies import HELD, maintain_live_ratios

    work = new_location(spark, "live-stream")
    table = CatalogTable(spark, table_name(f"{work}/live"), HELD)
    return maintain_live_ratios(spark, _stream_source(root, "responses"), work, table, Landed(spark, root).listings)


def live_record_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts from a stream of landing replies: live ratios above or below all of an instrument's
    stored history."""
    from pemonth.sources.store import CatalogTable, table_name
    from pemonth.streaming.replies import ALERTS, maintain_record_alerts

    work = new_location(spark, "alert-stream")
    table = CatalogTable(spark, table_name(f"{work}/alerts"), ALERTS)
    t = Landed(spark, root)
    return maintain_record_alerts(spark, _stream_source(root, "responses"), work, table, t.listings, t.valuations)


# ------------------------------------------------------------------ reference SQL

TOUCHED_MONTHS_SQL = r"""
SELECT ticker, CAST(date_trunc('month', ts) AS DATE) AS date, count(*) AS rows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       CAST(date_trunc('month', ts) AS DATE) < DATE '2026-06-01' AS late
FROM ticks WHERE landed_at >= TIMESTAMPTZ '2026-06-01 06:00:00+00'
GROUP BY 1, 2
"""
