"""Price stage: monthly bars from trade prints or from vendor monthly bars.

Plan shape for the print rollup, the hot path at scale:

    scan(ticks, pushed window filter) -> partial copy choice(ticker, seq)
      -> exchange(ticker, seq) -> final copy choice
      -> partial agg(ticker, month) -> exchange(ticker, month) -> final agg

Both reductions run partly before their exchange, so a hot key never reaches
one task whole. The first exchange spreads even a very hot ticker, because
``seq`` is part of its key, and a print re-delivered very many times collapses
to one row per map task before it is shuffled. The month rollup is a hash
aggregate (its open/close order is one packed decimal key, which a hash
aggregation buffer can hold), so each task sends at most one partial row per
(ticker, month) it saw, and a ticker holding a third of all prints still ends
in small final groups. Listed tickers are kept after the rollup, on monthly
grain, so the prints never meet the listings.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pemonth.functions import local_wall_clock, month_start, nan_to_null, utc_instant, utc_month
from pemonth.params import RunParams
from pemonth.schemas import BAR_COLUMNS


class EmptyPriceWindow(RuntimeError):
    """No usable print or bar lies in the requested window."""


def _valid_price(c: str = "price"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def counted_prints(ticks: DataFrame) -> DataFrame:
    """One row per (ticker, seq): the copy with the latest landed_at, then the
    larger price, then the larger volume (NULLs lowest). Copies repeat a print,
    so this is a keyed reduction with a map-side partial step: however many
    copies a print has, each task ships at most one of them."""
    best = F.max(F.struct("landed_at", "price", "volume", "ts")).alias("c")
    return (
        ticks.groupBy("ticker", "seq").agg(best)
        .select("ticker", "seq", "c.ts", "c.price", "c.volume", "c.landed_at")
    )


def print_order(ts: str = "ts", seq: str = "seq"):
    """(ts, seq) packed into one decimal(38,0) that sorts like the pair:
    wall-clock microseconds (computed without any time zone) times 10^20 plus
    seq shifted to be non-negative (it stays below 2^64 < 10^20)."""
    t = F.col(ts)
    micros = (
        F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    ).cast("decimal(38,0)")
    shift = F.lit("9223372036854775808").cast("decimal(38,0)")
    return micros * F.lit("100000000000000000000").cast("decimal(38,0)") + (F.col(seq).cast("decimal(38,0)") + shift)


def rollup_months(prints: DataFrame) -> DataFrame:
    """Monthly OHLCV from counted prints with a usable price.

    open/close are the prices of the first/last print by (ts, seq); high/low the
    extremes; volume the total with NULL counted as 0."""
    order = print_order()
    return (
        prints.where(_valid_price())
        .groupBy("ticker", month_start(F.to_date("ts")).alias("date"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.coalesce("volume", F.lit(0))).cast("long").alias("volume"),
        )
        .select(*BAR_COLUMNS)
    )


def monthly_bars(ticks: DataFrame) -> DataFrame:
    """Roll trade prints up into monthly bars per ticker (repeats counted once)."""
    return rollup_months(counted_prints(ticks))


def bars_of_runs(ticks: DataFrame, runs: list[RunParams]) -> DataFrame:
    """The monthly bars (run, ticker, date, ...) that each of several runs sees, in one reading
    of the prints; ``run`` is its place in ``runs``, which are in the order of their times.

    A run sees the copies landed by its run time in its own price window. So each copy has a
    first and a last run, and a print shuffles once, as one row: the best copy of those that
    every run sees, and for each run the best of the others. Prints whose copies all have the
    same runs stay one row, the rest get one for each run. Bars are then formed for each span
    of runs, and only these few rows are repeated for every run they hold, where they lie."""
    day, n = F.expr("INTERVAL 1 DAY"), len(runs)

    def count(conditions):
        return reduce(add, (c.cast("int") for c in conditions))

    first = count(~((F.col("landed_at") <= utc_instant(r.run_ts)) & (F.col("ts") < F.lit(r.as_of).cast("timestamp_ntz") + day)) for r in runs)
    last = count(F.col("ts") >= F.lit(r.window_start).cast("timestamp_ntz") for r in runs) - 1
    spans = ticks.select("*", first.alias("first"), last.alias("last")).where("first <= last")
    copy, always = F.struct("landed_at", "price", "volume", "ts"), (F.col("first") == 0) & (F.col("last") == n - 1)
    some = [F.max(F.when(~always & F.lit(k).between(F.col("first"), F.col("last")), copy)).alias(f"c{k}") for k in range(n)]
    copies = spans.groupBy("ticker", "seq").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("first").alias("first_to"), F.min("last").alias("last_from"),
        F.max(F.when(always, copy)).alias("always"), *some)
    best = F.array(*(F.struct(F.lit(k).alias("first"), F.lit(k).alias("last"), F.greatest("always", f"c{k}").alias("c")) for k in range(n)))
    one = F.array(F.struct("first", "last", F.coalesce("always", *(f"c{k}" for k in range(n))).alias("c")))
    alike = (F.col("first") == F.col("first_to")) & (F.col("last") == F.col("last_from"))
    counted = copies.select("ticker", "seq", F.explode(F.when(alike, one).otherwise(best)).alias("x")) \
        .select("ticker", "seq", "x.first", "x.last", "x.c.ts", "x.c.price", "x.c.volume").where(_valid_price())
    order = print_order()
    parts = counted.groupBy("ticker", month_start(F.to_date("ts")).alias("date"), "first", "last").agg(
        F.min_by("price", order).alias("open"), F.min(order).alias("opened"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.max(order).alias("closed"), F.sum(F.coalesce("volume", F.lit(0))).alias("volume"))
    return parts.repartition("ticker", "date").withColumn("run", F.explode(F.sequence("first", "last"))).groupBy("run", "ticker", "date").agg(
        F.min_by("open", "opened").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "closed").alias("close"), F.sum("volume").cast("long").alias("volume"))


def late_print_impact(ticks: DataFrame) -> DataFrame:
    """Each month's bar as its scheduled run saw it (the 1st of the next month, 06:00
    UTC) against the bar from everything landed since: added, withdrawn, revised or same.

    The prints are read once. Copies of a print first reduce to the best one between any
    two runs; each of those counts until the next one landed. So one rollup forms both
    bars, however late the copies are."""
    seen_by = utc_month(F.col("landed_at") - F.expr("INTERVAL '6:00:00.000001' HOUR TO SECOND"))
    best = F.max(F.struct("landed_at", "price", "volume", "ts")).alias("c")
    copies = ticks.groupBy("ticker", "seq", seen_by.alias("seen")).agg(best)
    replaced = F.lead("seen").over(Window.partitionBy("ticker", "seq").orderBy("seen"))
    prints = copies.withColumn("replaced", replaced) \
        .select("ticker", "seq", "c.ts", "c.price", "c.volume", "seen", "replaced",
                month_start(F.to_date("c.ts")).alias("date")).where(_valid_price())
    order = print_order()
    shown = {
        "first": (F.col("seen") <= F.col("date")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("date"))),
        "final": F.col("replaced").isNull(),
    }
    figures = []
    for bar, counts in shown.items():
        price, at = F.when(counts, F.col("price")), F.when(counts, order)
        figures += [F.min_by(price, at).alias(f"{bar}_open"), F.max(price).alias(f"{bar}_high"),
                    F.min(price).alias(f"{bar}_low"), F.max_by(price, at).alias(f"{bar}_close"),
                    F.sum(F.when(counts, F.coalesce("volume", F.lit(0)))).cast("long").alias(f"{bar}_volume")]
    both = prints.groupBy("ticker", "date").agg(*figures)
    same = [F.col(f"first_{c}") == F.col(f"final_{c}") for c in BAR_COLUMNS[2:]]
    change = (
        F.when(F.col("first_close").isNull(), "added").when(F.col("final_close").isNull(), "withdrawn")
        .when(same[0] & same[1] & same[2] & same[3] & same[4], "same").otherwise("revised")
    )
    return both.where("first_close IS NOT NULL OR final_close IS NOT NULL").select(
        "ticker", "date", "first_close", "first_volume", "final_close", "final_volume", change.alias("change"))


def window_prints(ticks: DataFrame, params: RunParams, bounded_below: bool = True) -> DataFrame:
    """Prints whose local date lies in the trailing window. The bounds are plain
    comparisons on the raw ``ts`` column, so they reach the Parquet scan as
    pushed filters."""
    end = F.lit(params.as_of).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    cond = F.col("ts") < end
    if bounded_below:
        cond = cond & (F.col("ts") >= F.lit(params.window_start).cast("timestamp_ntz"))
    return ticks.where(cond)


def price_history_scan(ticks: DataFrame, listings: DataFrame, params: RunParams,
                       bounded_below: bool = True) -> DataFrame:
    """Monthly bars of listed tickers in the trailing window ending at as_of.

    Bars are keyed by ticker, so keeping listed tickers after the rollup gives
    the same rows as filtering the prints, while the join then runs on monthly
    grain: the prints are never shuffled or matched against the listings, however
    many instruments are listed."""
    listed = listings.select("ticker").distinct()
    return monthly_bars(window_prints(ticks, params, bounded_below)).join(listed, "ticker", "left_semi")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail the job when ``df`` is empty (an early stop: at most one row is read)."""
    if df.isEmpty():
        raise EmptyPriceWindow(f"no usable {what} in the window")
    return df


def _repeat_flag(ticks: DataFrame) -> tuple[DataFrame, object]:
    """Marks every copy other than the counted one.

    With a row identity (``_file``, ``_row`` from the scan) the counted copy of
    each print is found by a keyed reduction with a map-side partial step and
    joined back; adaptive execution splits a hot (ticker, seq) on the large
    side of that join, so a print with a third of all copies is still spread
    over many tasks. Frames without an identity rank copies with a window."""
    if "_row" in ticks.columns and "_file" in ticks.columns:
        order = F.struct("landed_at", "price", "volume", "_file", "_row")
        winners = ticks.groupBy("ticker", "seq").agg(F.max(order).alias("_w"))
        joined = ticks.join(winners, ["ticker", "seq"], "left")
        same = (F.col("_file") == F.col("_w._file")) & (F.col("_row") == F.col("_w._row"))
        return joined, ~same
    w = Window.partitionBy("ticker", "seq").orderBy(
        F.col("landed_at").desc_nulls_last(), F.col("price").desc_nulls_last(),
        F.col("volume").desc_nulls_last())
    return ticks, F.row_number().over(w) > 1


def tick_quarantine(ticks: DataFrame, listings: DataFrame, params: RunParams) -> DataFrame:
    """Every print the price stage does not count, with the first reason that
    applies: repeat, bad_price, unlisted, outside_window."""
    flagged, repeat = _repeat_flag(ticks)
    listed = listings.select("ticker", F.lit(True).alias("_listed")).distinct()
    start = F.lit(params.window_start).cast("timestamp_ntz")
    end = F.lit(params.as_of).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    reason = (
        F.when(repeat, "repeat")
        .when(~_valid_price(), "bad_price")
        .when(F.col("_listed").isNull(), "unlisted")
        .when((F.col("ts") < start) | (F.col("ts") >= end), "outside_window")
    )
    cols = ["ticker", "ts", "seq", "price", "volume", "landed_at"]
    return (
        flagged.join(listed, "ticker", "left")
        .select(*cols, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- vendor bars

def _vendor_local_month(bars: DataFrame, listings: DataFrame) -> DataFrame:
    zones = listings.select("ticker", "tz")
    return (
        bars.join(zones, "ticker", "left")
        .withColumn("_month", month_start(F.to_date(local_wall_clock("date", "tz"))))
    )


def _vendor_rank_key():
    """Winner per (ticker, local month): latest fetched_at, then the larger close
    with NaN and NULL lowest; the remaining columns only break exact ties."""
    return [
        F.col("fetched_at"), nan_to_null("close"), F.col("open"), F.col("high"),
        F.col("low"), F.col("volume"), F.col("dividends"), F.col("stock_splits"),
    ]


def normalize_bars(vendor_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Clean monthly bars from vendor bars: local month dates, NaN as NULL,
    integer volume truncated toward zero (0 when missing), one bar per month."""
    keyed = _vendor_local_month(vendor_bars, listings).where(F.col("tz").isNotNull())
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(_vendor_rank_key())])
    best = F.max_by(F.struct("open", "high", "low", "close", "volume"), key).alias("b")
    volume = F.coalesce(nan_to_null("b.volume").try_cast("long"), F.lit(0).cast("long"))
    return (
        keyed.groupBy("ticker", F.col("_month").alias("date")).agg(best)
        .select(
            "ticker", "date",
            nan_to_null("b.open").alias("open"), nan_to_null("b.high").alias("high"),
            nan_to_null("b.low").alias("low"), nan_to_null("b.close").alias("close"),
            volume.alias("volume"),
        )
    )


def vendor_bar_quarantine(vendor_bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Vendor bars that normalization does not take: unlisted, or superseded by
    the winning row of the same ticker and local month.

    With a row identity (``_file``, ``_row``) the winner of each month is found
    by a keyed reduction and joined back, so a month fetched very many times is
    still spread over tasks; frames without one rank rows with a window."""
    keyed = _vendor_local_month(vendor_bars, listings)
    keys = _vendor_rank_key()
    if "_row" in vendor_bars.columns and "_file" in vendor_bars.columns:
        order = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)], F.col("_file"), F.col("_row"))
        winners = keyed.where(F.col("tz").isNotNull()).groupBy("ticker", "_month").agg(F.max(order).alias("_w"))
        keyed = keyed.join(winners, ["ticker", "_month"], "left")
        superseded = ~((F.col("_file") == F.col("_w._file")) & (F.col("_row") == F.col("_w._row")))
    else:
        w = Window.partitionBy("ticker", "_month").orderBy(*[k.desc_nulls_last() for k in keys])
        superseded = F.row_number().over(w) > 1
    reason = F.when(F.col("tz").isNull(), "unlisted").when(superseded, "superseded")
    cols = [c for c in vendor_bars.columns if c not in ("_file", "_row")]
    return keyed.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def vendor_window(bars: DataFrame, params: RunParams) -> DataFrame:
    """Normalized vendor bars whose month lies in the trailing window."""
    start = params.window_start.replace(day=1)
    return bars.where(F.col("date").between(F.lit(start), F.lit(params.month)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state the same results.

def print_bars_cte(name: str, where: str = "") -> str:
    """A CTE ``name`` of monthly bars from the ticks rows passing ``where``."""
    return f"""
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, seq
           ORDER BY landed_at DESC, price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM ticks {where}
), {name} AS (
  SELECT ticker, CAST(date_trunc('month', ts) AS DATE) AS date,
         first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume
  FROM {name}_ranked WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price)
  GROUP BY 1, 2
)"""


WINDOW_FILTER = """WHERE ticker IN (SELECT ticker FROM listings)
    AND ts >= TIMESTAMP '2006-06-20 00:00:00' AND ts < TIMESTAMP '2026-06-21 00:00:00'"""

MONTHLY_BARS_SQL = "WITH" + print_bars_cte("bars") + "\nSELECT * FROM bars"

PRICE_HISTORY_SCAN_SQL = "WITH" + print_bars_cte("bars", WINDOW_FILTER) + "\nSELECT * FROM bars"

LATE_PRINT_IMPACT_SQL = "WITH" + print_bars_cte("final") + r""",
runs AS (
  SELECT DISTINCT CAST(date_trunc('month', ts) AS DATE) AS date,
         CAST(date_trunc('month', ts) + INTERVAL 1 MONTH + INTERVAL 6 HOUR AS TIMESTAMPTZ) AS run_at FROM ticks
), seen AS (
  SELECT r.date AS run, t.*, row_number() OVER (PARTITION BY r.date, ticker, seq
           ORDER BY landed_at DESC, price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM ticks t JOIN runs r ON t.landed_at <= r.run_at
), first_bars AS (
  SELECT ticker, run AS date, first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume
  FROM seen WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price) AND CAST(date_trunc('month', ts) AS DATE) = run
  GROUP BY 1, 2
)
SELECT ticker, date, a.close AS first_close, a.volume AS first_volume, b.close AS final_close, b.volume AS final_volume,
       CASE WHEN a.close IS NULL THEN 'added' WHEN b.close IS NULL THEN 'withdrawn'
            WHEN (a.open, a.high, a.low, a.close, a.volume) = (b.open, b.high, b.low, b.close, b.volume) THEN 'same'
            ELSE 'revised' END AS change
FROM first_bars a FULL JOIN final b USING (ticker, date)
"""

TICK_QUARANTINE_SQL = r"""
WITH r AS (
  SELECT t.*, l.ticker IS NOT NULL AS listed,
         row_number() OVER (PARTITION BY t.ticker, t.seq
           ORDER BY t.landed_at DESC, t.price DESC NULLS LAST, t.volume DESC NULLS LAST) AS rn
  FROM ticks t LEFT JOIN listings l ON l.ticker = t.ticker
), q AS (
  SELECT ticker, ts, seq, price, volume, landed_at,
         CASE WHEN rn > 1 THEN 'repeat'
              WHEN price IS NULL OR isnan(price) THEN 'bad_price'
              WHEN NOT listed THEN 'unlisted'
              WHEN ts < TIMESTAMP '2006-06-20 00:00:00' OR ts >= TIMESTAMP '2026-06-21 00:00:00' THEN 'outside_window'
         END AS reason
  FROM r
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

NORMALIZED_BARS_CTE = r"""
vendor_keyed AS (
  SELECT b.*, CAST(date_trunc('month', timezone(l.tz, b.date)) AS DATE) AS m
  FROM vendor_bars b JOIN listings l ON l.ticker = b.ticker
), vendor_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, m ORDER BY fetched_at DESC,
           CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
           open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
           dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM vendor_keyed
), normalized AS (
  SELECT ticker, m AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         coalesce(TRY_CAST(trunc(CASE WHEN isnan(volume) THEN NULL ELSE volume END) AS BIGINT), 0) AS volume
  FROM vendor_ranked WHERE rn = 1
)"""

NORMALIZE_BARS_SQL = "WITH" + NORMALIZED_BARS_CTE + "\nSELECT * FROM normalized"

VENDOR_BAR_QUARANTINE_SQL = r"""
WITH k AS (
  SELECT b.*, l.tz, CAST(date_trunc('month', timezone(l.tz, b.date)) AS DATE) AS m
  FROM vendor_bars b LEFT JOIN listings l ON l.ticker = b.ticker
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, m ORDER BY fetched_at DESC,
           CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
           open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
           dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM k
)
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, fetched_at,
       CASE WHEN tz IS NULL THEN 'unlisted' ELSE 'superseded' END AS reason
FROM r WHERE tz IS NULL OR rn > 1
"""
