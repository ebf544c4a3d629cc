"""Questions asked of the stored monthly table.

Every window is partitioned by ticker. After the monthly rollup a ticker holds
at most twelve rows a year, so no window partition is large or skewed.
Arithmetic on stored values stays in decimals: a quotient keeps at least 18
places before the final half-away-from-zero rounding, so ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pemonth.functions import eps_from_decimals, month_start, null_safe_differs
from pemonth.schemas import RATIO


def change_pct(now, before):
    """(now - before) / before * 100 on decimals, rounded half away from zero to
    2 places; NULL when either is NULL or ``before`` is 0."""
    now, before = F.col(now), F.col(before)
    q = ((now - before) * F.lit(100)) / before.cast("decimal(20,2)")
    return F.when(before != 0, F.round(q, 2)).cast("decimal(16,2)")


def change_pct_double(now, before):
    """The same change on doubles, rounded half away from zero to 2 places."""
    now, before = F.col(now), F.col(before)
    return F.when(before != 0, F.round((now - before) / before * F.lit(100.0), 2))


def yoy_change(table: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Each stored row against the same ticker's row exactly one calendar year
    earlier (a date match, so a missing month is never bridged). ``tickers``
    restricts the answer; the filter reaches both sides of the self-join."""
    if tickers is not None:
        table = table.where(F.col("ticker").isin(list(tickers)))
    a = table.select("ticker", "date", F.col("close").alias("price"), F.col("pe_ratio").alias("pe_current"),
                     F.add_months("date", -12).alias("_prev"))
    b = table.select("ticker", F.col("date").alias("_prev"), F.col("pe_ratio").alias("pe_1y_ago"))
    return a.join(b, ["ticker", "_prev"], "left").select(
        "ticker", "date", "price", "pe_current", "pe_1y_ago",
        change_pct("pe_current", "pe_1y_ago").alias("pe_change_pct"),
    )


LATEST_VIEW_SQL = """
SELECT * EXCEPT (newest) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS newest FROM {table}
) WHERE newest = 1
"""

YOY_VIEW_SQL = """
SELECT a.ticker, a.date, a.close AS price, a.pe_ratio AS pe_current, b.pe_ratio AS pe_1y_ago,
       CAST(CASE WHEN b.pe_ratio != 0 THEN
         round((a.pe_ratio - b.pe_ratio) * 100 / CAST(b.pe_ratio AS DECIMAL(20, 2)), 2) END AS DECIMAL(16, 2)) AS pe_change_pct
FROM {table} a LEFT JOIN {table} b ON b.ticker = a.ticker AND b.date = add_months(a.date, -12)
"""


def create_views(spark: SparkSession, table: str) -> tuple[str, str]:
    """Views in the catalog over the stored table of that name, unless they exist:
    ``<table>_latest`` and ``<table>_yoy``. They show what the table holds when asked, in any
    session; returns their names."""
    names = f"{table}_latest", f"{table}_yoy"
    for name, query in zip(names, (LATEST_VIEW_SQL, YOY_VIEW_SQL)):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query.format(table=table)}")
    return names


def newest_rows(df: DataFrame, n: int) -> DataFrame:
    """Per ticker, the n rows with the greatest dates. Spark plans this as a
    per-partition group limit before the exchange, so only n rows per ticker
    and task are shuffled."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def returns_after_valuation(table: DataFrame) -> DataFrame:
    """Price returns over the next one, three and five years by how dear the month was:
    each ticker's months with a positive ratio fall into fifths of its own history, 1 the
    cheapest (equal ratios share one). A return needs the stored row exactly that many
    years on; gaps are not bridged."""
    by_ticker = Window.partitionBy("ticker")
    cheaper = F.rank().over(by_ticker.orderBy("pe_ratio")) - 1
    fifth = (F.floor(cheaper * 5 / F.count(F.lit(1)).over(by_ticker)) + 1).cast("int")
    bought = table.where("pe_ratio > 0").select("ticker", "date", F.col("close").cast("double").alias("paid"), fifth.alias("fifth"))
    held = bought.where("paid != 0").withColumn("years", F.explode(F.array(F.lit(1), F.lit(3), F.lit(5)))) \
        .withColumn("date", F.add_months("date", F.col("years") * 12))
    later = table.select("ticker", "date", F.col("close").cast("double").alias("later"))
    gain = held.join(later, ["ticker", "date"]).withColumn("gain", (F.col("later") - F.col("paid")) / F.col("paid") * 100)
    return gain.where("gain IS NOT NULL").groupBy("ticker", "fifth", "years").agg(
        F.count(F.lit(1)).alias("months"), F.avg("gain").alias("mean_return"), F.min("gain").alias("worst_return"),
        F.max("gain").alias("best_return"), F.avg((F.col("gain") > 0).cast("double")).alias("gain_share"))


def valuation_bands(table: DataFrame) -> DataFrame:
    """Each stored month's ratio against the mean and sample standard deviation of the
    five years that end with its own date, by the rows that are there."""
    day = (F.year("date") * 12 + F.month("date")) * 32 + F.day("date")
    window = Window.partitionBy("ticker").orderBy(day).rangeBetween(1 - 60 * 32, 0)
    ratio = F.col("pe_ratio").cast("double")
    spread = F.when(F.count(ratio).over(window) > 1, F.when(F.min(ratio).over(window) == F.max(ratio).over(window), 0.0).otherwise(F.stddev_samp(ratio).over(window)))
    bands = table.select("ticker", "date", "pe_ratio", F.avg(ratio).over(window).alias("pe_mean"), spread.alias("pe_stddev"))
    return bands.withColumn("deviations", F.when(F.col("pe_stddev") > 0, (ratio - F.col("pe_mean")) / F.col("pe_stddev")))


def market_valuation(table: DataFrame, listings: DataFrame) -> DataFrame:
    """Per kind of instrument and month: how many are stored, how many have a positive
    ratio, their median, and the ratio of a basket with as much money in each."""
    ratio = F.when(F.col("pe_ratio") > 0, F.col("pe_ratio").cast("double"))
    return table.join(listings.select("ticker", "kind"), "ticker").groupBy("kind", "date").agg(
        F.count("*").alias("instruments"),
        F.count(ratio).alias("with_ratio"),
        F.median(ratio).alias("median_pe"),
        (F.count(ratio) / F.sum(1 / ratio)).alias("combined_pe"),
    )


def recent_yoy(table: DataFrame, n: int = 24) -> DataFrame:
    return newest_rows(yoy_change(table), n)


def last_n_months(table: DataFrame, n: int = 12) -> DataFrame:
    return newest_rows(table.select("ticker", "date", "close", "pe_ratio"), n)


def latest_snapshot(table: DataFrame) -> DataFrame:
    """The newest stored row of each ticker with all its columns."""
    return newest_rows(table, 1).select(*table.columns)


def yearly_ratio_stats(table: DataFrame) -> DataFrame:
    """Average, lowest and highest ratio per ticker and calendar year; NULL
    ratios are ignored and an all-NULL year still appears."""
    pe = F.col("pe_ratio")
    avg = F.try_divide(F.sum(pe), F.count(pe).cast("decimal(20,0)"))
    return table.groupBy("ticker", F.year("date").alias("year")).agg(
        F.round(avg, 2).cast(RATIO).alias("avg_pe"),
        F.min(pe).cast(RATIO).alias("min_pe"),
        F.max(pe).cast(RATIO).alias("max_pe"),
    )


def ratio_percentile(table: DataFrame) -> DataFrame:
    """Each row's ratio ranked against the ticker's whole history on a 0-100
    scale: (rank - 1) / (rows - 1) * 100, ties sharing the lowest rank and
    NULL ratios ranked after every value."""
    w = Window.partitionBy("ticker").orderBy(F.col("pe_ratio").asc_nulls_last())
    return table.select("ticker", "date", "pe_ratio",
                        (F.percent_rank().over(w) * F.lit(100.0)).alias("pe_percentile"))


def approx_ratio_percentile(table: DataFrame, grid: int = 200, accuracy: int = 10000) -> DataFrame:
    """Percentile ranks from a per-ticker quantile sketch instead of a sort.

    For each ticker ``percentile_approx`` gives ``grid + 1`` cut points (a
    mergeable sketch, aggregated map-side, so a very long series is never
    sorted in one task). A row's count of smaller values is read off the cut
    points: c lies in [(j - 1) m / G, j m / G) where j is the number of cut
    points below the value and m the non-NULL count, and the midpoint is used.
    The error is at most (0.5 / G + 1 / accuracy) * 100 * n / (n - 1) points:
    with the defaults 0.52 points for two rows, falling toward 0.26 for long
    series. NULL ratios are exact (c = m)."""
    pe = F.col("pe_ratio").cast("double")
    qs = [i / grid for i in range(grid + 1)]
    sketch = table.groupBy("ticker").agg(
        F.percentile_approx(pe, qs, accuracy).alias("_cuts"),
        F.count(F.lit(1)).alias("_n"),
        F.count(pe).alias("_m"),
    )
    rows = table.join(sketch, "ticker")
    below = F.size(F.filter("_cuts", lambda x: x < pe))
    est = (below - F.lit(0.5)) * F.col("_m") / F.lit(float(grid))
    smaller = F.when(pe.isNull(), F.col("_m").cast("double")).when(below == 0, F.lit(0.0)) \
        .otherwise(F.greatest(F.lit(1.0), F.least(F.col("_m").cast("double"), est)))
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(smaller / (F.col("_n") - 1) * F.lit(100.0))
    return rows.select("ticker", "date", "pe_ratio", pct.alias("pe_percentile"))


def missing_ratio_months(table: DataFrame) -> DataFrame:
    """Per ticker with any: the count and the ascending list of months that have
    a price but no ratio. The list is bounded by the ticker's month count."""
    return (
        table.where(F.col("pe_ratio").isNull())
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("missing"), F.sort_array(F.collect_list("date")).alias("months"))
    )


def ratio_coverage(table: DataFrame) -> DataFrame:
    return table.groupBy("ticker").agg(
        F.count("pe_ratio").alias("with_ratio"), F.count(F.lit(1)).alias("total"))


def source_counts(table: DataFrame) -> DataFrame:
    return table.groupBy("ticker", "pe_source").agg(F.count(F.lit(1)).alias("n"))


def series_extent(bars: DataFrame, ratios: DataFrame, stored: DataFrame) -> DataFrame:
    """Row count, first and last date per ticker for each of the three series."""
    parts = [
        bars.select("ticker", "date", F.lit("bars").alias("series")),
        ratios.select("ticker", "date", F.lit("ratios").alias("series")),
        stored.select("ticker", "date", F.lit("stored").alias("series")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("ticker", "series").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def implied_eps(table: DataFrame) -> DataFrame:
    """Implied EPS recomputed exactly from stored close and ratio, and whether
    the stored value disagrees (two NULLs agree)."""
    eps = eps_from_decimals("close", "pe_ratio")
    return table.select(
        "ticker", "date", eps.cast("double").alias("eps_ttm"), F.col("eps_ttm").alias("stored_eps"),
        null_safe_differs(eps, F.col("eps_ttm")).alias("differs"),
    )


def store_integrity_audit(table: DataFrame) -> DataFrame:
    """One row per stored row and rule it breaks: duplicate_key, duplicate_id,
    null_required, not_month_start, eps_mismatch."""
    by_key = Window.partitionBy("ticker", "date")
    by_id = Window.partitionBy("id")
    eps = eps_from_decimals("close", "pe_ratio")
    null_req = F.col("date").isNull() | F.col("ticker").isNull() | F.col("close").isNull() | F.col("updated_at").isNull()
    counted = table.select(
        "*", F.count(F.lit(1)).over(by_key).alias("_key_rows"), F.count(F.lit(1)).over(by_id).alias("_id_rows"))
    rules = F.array(
        F.when(F.col("_key_rows") > 1, F.lit("duplicate_key")),
        F.when(F.col("_id_rows") > 1, F.lit("duplicate_id")),
        F.when(null_req, F.lit("null_required")),
        F.when(F.col("date") != month_start("date"), F.lit("not_month_start")),
        F.when(null_safe_differs(eps, F.col("eps_ttm")), F.lit("eps_mismatch")),
    )
    return counted.select("id", "ticker", "date", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def _month_span(first, last):
    """Month starts from first to last inclusive (empty when first > last)."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def calendar_gaps(table: DataFrame) -> DataFrame:
    """First-of-month dates strictly between a ticker's first and last stored
    date that have no stored row."""
    ext = table.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    start = F.add_months(month_start("lo"), 1)
    months = ext.select("ticker", "hi", F.explode(_month_span(start, F.col("hi"))).alias("date")) \
        .where(F.col("date") < F.col("hi")).drop("hi")
    return months.join(table.select("ticker", "date"), ["ticker", "date"], "left_anti")


def yearly_coverage(table: DataFrame) -> DataFrame:
    """Per ticker and year in its stored span: months expected, stored, and
    stored with a ratio."""
    ext = table.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    months = ext.select("ticker", "hi", F.explode(_month_span(month_start("lo"), month_start("hi"))).alias("m")) \
        .where(F.col("m") <= F.col("hi"))
    expected = months.groupBy("ticker", F.year("m").alias("year")).agg(F.count(F.lit(1)).cast("int").alias("expected"))
    years = ext.select("ticker", F.explode(F.sequence(F.year("lo"), F.year("hi"))).alias("year"))
    stored = table.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("stored"), F.count("pe_ratio").alias("with_ratio"))
    zero = F.lit(0).cast("long")
    return (
        years.join(expected, ["ticker", "year"], "left").join(stored, ["ticker", "year"], "left")
        .select("ticker", "year", F.coalesce("expected", F.lit(0)).alias("expected"),
                F.coalesce("stored", zero).alias("stored"), F.coalesce("with_ratio", zero).alias("with_ratio"))
    )


def valuation_dashboard(table: DataFrame) -> DataFrame:
    """Per ticker, its newest stored row with percentile, year-over-year change
    and that year's average ratio."""
    latest = latest_snapshot(table)
    pct = ratio_percentile(table).select("ticker", "date", "pe_percentile")
    yoy = yoy_change(table).select("ticker", "date", "pe_1y_ago", "pe_change_pct")
    yearly = yearly_ratio_stats(table).select("ticker", "year", "avg_pe")
    keys = latest.select("ticker", "date")
    return (
        latest.join(pct.join(keys, ["ticker", "date"], "left_semi"), ["ticker", "date"], "left")
        .join(yoy.join(keys, ["ticker", "date"], "left_semi"), ["ticker", "date"], "left")
        .withColumn("year", F.year("date"))
        .join(yearly, ["ticker", "year"], "left")
        .select("ticker", "date", "close", "pe_ratio", "eps_ttm", "pe_source", "pe_percentile",
                "pe_1y_ago", "pe_change_pct", "avg_pe")
    )


def bar_reconciliation(print_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Bars rolled up from prints against the vendor's bars, month by month."""
    p = print_bars.select("ticker", "date", F.lit(True).alias("in_prints"),
                          F.col("close").alias("close_prints"), F.col("volume").alias("volume_prints"))
    v = vendor_bars.select("ticker", "date", F.lit(True).alias("in_vendor"),
                           F.col("close").alias("close_vendor"), F.col("volume").alias("volume_vendor"))
    j = p.join(v, ["ticker", "date"], "full")
    cp, cv = F.col("close_prints"), F.col("close_vendor")
    return j.select(
        "ticker", "date",
        F.coalesce("in_prints", F.lit(False)).alias("in_prints"),
        F.coalesce("in_vendor", F.lit(False)).alias("in_vendor"),
        "close_prints", "close_vendor",
        F.when(cp.isNotNull() & cv.isNotNull() & (cv != 0), (cp - cv) / cv * F.lit(100.0)).alias("close_diff_pct"),
        "volume_prints", "volume_vendor",
    )


def refresh_report(built: DataFrame) -> DataFrame:
    """The run's figures per ticker: bars, ratio coverage, first and last month,
    months without a ratio and rows per source label."""
    per_source = built.groupBy("ticker", "pe_source").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("ticker").agg(F.map_from_entries(F.collect_list(F.struct("pe_source", "n"))).alias("source_counts"))
    missing = F.filter(F.sort_array(F.collect_list(F.when(F.col("pe_ratio").isNull(), F.col("date")))),
                       lambda d: d.isNotNull())
    figures = built.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.count("pe_ratio").alias("with_ratio"),
        F.min("date").alias("first_month"), F.max("date").alias("last_month"),
        missing.alias("missing_months"),
    )
    return figures.join(per_source, "ticker", "left")


def touched_months(ticks: DataFrame, cutoff) -> DataFrame:
    """Ticker-months that received prints landed at or after ``cutoff`` (a
    timestamp Column), late corrections to old months included."""
    recent = ticks.where(F.col("landed_at") >= cutoff)
    return recent.groupBy("ticker", month_start(F.to_date("ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables (views named like the landed tables) that
# state the same results independently. Decimal rounding is done in integer
# hundredths so no tie is decided by a binary fraction.

RETURNS_AFTER_VALUATION_SQL = r"""
WITH bought AS (
  SELECT v.ticker, v.date, CAST(v.close AS DOUBLE) AS paid,
         CAST(5 * (SELECT count(*) FROM valuations o WHERE o.ticker = v.ticker AND o.pe_ratio > 0 AND o.pe_ratio < v.pe_ratio)
              // count(*) OVER (PARTITION BY v.ticker) + 1 AS INTEGER) AS fifth
  FROM valuations v WHERE v.pe_ratio > 0
), gains AS (
  SELECT b.ticker, b.fifth, y.years, (CAST(l.close AS DOUBLE) - paid) / paid * 100 AS gain
  FROM bought b CROSS JOIN (VALUES (1), (3), (5)) y(years)
  JOIN valuations l ON l.ticker = b.ticker AND l.date = b.date + to_years(y.years)
  WHERE paid <> 0 AND l.close IS NOT NULL
)
SELECT ticker, fifth, years, count(*) AS months, avg(gain) AS mean_return, min(gain) AS worst_return,
       max(gain) AS best_return, avg(CASE WHEN gain > 0 THEN 1.0 ELSE 0.0 END) AS gain_share
FROM gains GROUP BY 1, 2, 3
"""

YOY_CHANGE_SQL = r"""
WITH j AS (
  SELECT a.ticker, a.date, a.close AS price, a.pe_ratio AS pe_current, b.pe_ratio AS pe_1y_ago,
         CAST((a.pe_ratio - b.pe_ratio) * 100 AS HUGEINT) * 10000 AS n,
         CAST(b.pe_ratio * 100 AS HUGEINT) AS d
  FROM valuations a
  LEFT JOIN valuations b ON b.ticker = a.ticker AND b.date = CAST(a.date - INTERVAL 1 YEAR AS DATE)
)
SELECT ticker, date, price, pe_current, pe_1y_ago,
       CAST(CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END
            * 0.01 AS DECIMAL(16,2)) AS pe_change_pct
FROM j
ORDER BY ticker, date DESC
"""

RECENT_YOY_SQL = r"""
WITH j AS (
  SELECT a.ticker, a.date, a.close AS price, a.pe_ratio AS pe_current, b.pe_ratio AS pe_1y_ago,
         CAST((a.pe_ratio - b.pe_ratio) * 100 AS HUGEINT) * 10000 AS n,
         CAST(b.pe_ratio * 100 AS HUGEINT) AS d
  FROM valuations a
  LEFT JOIN valuations b ON b.ticker = a.ticker AND b.date = CAST(a.date - INTERVAL 1 YEAR AS DATE)
)
SELECT ticker, date, price, pe_current, pe_1y_ago,
       CAST(CASE WHEN d <> 0 THEN sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END
            * 0.01 AS DECIMAL(16,2)) AS pe_change_pct
FROM j
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 24
ORDER BY ticker, date DESC
"""

YEARLY_RATIO_STATS_SQL = r"""
WITH g AS (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year,
         sum(CAST(pe_ratio * 100 AS HUGEINT)) AS s, count(pe_ratio) AS c,
         min(pe_ratio) AS min_pe, max(pe_ratio) AS max_pe
  FROM valuations GROUP BY 1, 2
)
SELECT ticker, year,
       CAST(CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) + c) // (2 * c)) END * 0.01 AS DECIMAL(8,2)) AS avg_pe,
       min_pe, max_pe
FROM g
ORDER BY ticker, year DESC
"""

RATIO_PERCENTILE_SQL = r"""
SELECT ticker, date, pe_ratio,
       percent_rank() OVER (PARTITION BY ticker ORDER BY pe_ratio ASC NULLS LAST) * 100 AS pe_percentile
FROM valuations
ORDER BY ticker, date DESC
"""

LATEST_SNAPSHOT_SQL = r"""
SELECT * FROM valuations
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

LAST_N_MONTHS_SQL = r"""
SELECT ticker, date, close, pe_ratio FROM valuations
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 12
ORDER BY ticker, date DESC
"""

MISSING_RATIO_MONTHS_SQL = r"""
SELECT ticker, count(*) AS missing, list(date ORDER BY date) AS months
FROM valuations WHERE pe_ratio IS NULL GROUP BY ticker
"""

RATIO_COVERAGE_SQL = r"""
SELECT ticker, count(pe_ratio) AS with_ratio, count(*) AS total FROM valuations GROUP BY ticker
"""

SOURCE_COUNTS_SQL = r"""
SELECT ticker, pe_source, count(*) AS n FROM valuations GROUP BY ticker, pe_source ORDER BY ticker, n DESC
"""

IMPLIED_EPS_SQL = r"""
WITH q AS (
  SELECT ticker, date, eps_ttm AS stored_eps, pe_ratio,
         abs(CAST(close * 100 AS HUGEINT)) * 10000 AS n, sign(close) AS sg,
         CAST(pe_ratio * 100 AS HUGEINT) AS d
  FROM valuations
), r AS (
  SELECT *, CASE WHEN pe_ratio > 0 THEN
           sg * (n // d + CASE WHEN 2 * (n % d) > d THEN 1
                               WHEN 2 * (n % d) = d THEN (n // d) % 2 ELSE 0 END) END AS e
  FROM q
)
SELECT ticker, date, CAST(e AS DOUBLE) / 10000 AS eps_ttm, stored_eps,
       (CAST(e * 0.0001 AS DECIMAL(38,4)) IS DISTINCT FROM stored_eps) AS differs
FROM r
"""

STORE_INTEGRITY_AUDIT_SQL = r"""
WITH q AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, date) AS key_rows, count(*) OVER (PARTITION BY id) AS id_rows,
         abs(CAST(close * 100 AS HUGEINT)) * 10000 AS n, sign(close) AS sg, CAST(pe_ratio * 100 AS HUGEINT) AS d
  FROM valuations
), r AS (
  SELECT *, CASE WHEN pe_ratio > 0 THEN
           sg * (n // d + CASE WHEN 2 * (n % d) > d THEN 1
                               WHEN 2 * (n % d) = d THEN (n // d) % 2 ELSE 0 END) END AS e
  FROM q
)
SELECT id, ticker, date, 'duplicate_key' AS rule FROM r WHERE key_rows > 1
UNION ALL SELECT id, ticker, date, 'duplicate_id' FROM r WHERE id_rows > 1
UNION ALL SELECT id, ticker, date, 'null_required' FROM r
  WHERE date IS NULL OR ticker IS NULL OR close IS NULL OR updated_at IS NULL
UNION ALL SELECT id, ticker, date, 'not_month_start' FROM r WHERE day(date) <> 1
UNION ALL SELECT id, ticker, date, 'eps_mismatch' FROM r
  WHERE CAST(e * 0.0001 AS DECIMAL(38,4)) IS DISTINCT FROM eps_ttm
"""

CALENDAR_GAPS_SQL = r"""
WITH ext AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM valuations GROUP BY ticker),
m AS (
  SELECT ticker, CAST(unnest(generate_series(date_trunc('month', lo) + INTERVAL 1 MONTH, hi, INTERVAL 1 MONTH)) AS DATE) AS date, hi
  FROM ext WHERE date_trunc('month', lo) + INTERVAL 1 MONTH <= hi
)
SELECT ticker, date FROM m
WHERE date < hi AND NOT EXISTS (SELECT 1 FROM valuations v WHERE v.ticker = m.ticker AND v.date = m.date)
"""

YEARLY_COVERAGE_SQL = r"""
WITH ext AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM valuations GROUP BY ticker),
months AS (
  SELECT ticker, CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS m, hi
  FROM ext
),
expected AS (SELECT ticker, year(m) AS year, count(*) AS expected FROM months WHERE m <= hi GROUP BY 1, 2),
years AS (SELECT ticker, unnest(generate_series(year(lo), year(hi))) AS year FROM ext),
stored AS (SELECT ticker, year(date) AS year, count(*) AS stored, count(pe_ratio) AS with_ratio FROM valuations GROUP BY 1, 2)
SELECT y.ticker, CAST(y.year AS INTEGER) AS year, CAST(coalesce(e.expected, 0) AS INTEGER) AS expected,
       coalesce(s.stored, 0) AS stored, coalesce(s.with_ratio, 0) AS with_ratio
FROM years y
LEFT JOIN expected e ON e.ticker = y.ticker AND e.year = y.year
LEFT JOIN stored s ON s.ticker = y.ticker AND s.year = y.year
"""

VALUATION_DASHBOARD_SQL = r"""
WITH pct AS (
  SELECT ticker, date, percent_rank() OVER (PARTITION BY ticker ORDER BY pe_ratio ASC NULLS LAST) * 100 AS pe_percentile
  FROM valuations
), latest AS (
  SELECT * FROM valuations QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
), yoy AS (
  SELECT l.ticker, b.pe_ratio AS pe_1y_ago,
         CAST((l.pe_ratio - b.pe_ratio) * 100 AS HUGEINT) * 10000 AS n, CAST(b.pe_ratio * 100 AS HUGEINT) AS d
  FROM latest l LEFT JOIN valuations b ON b.ticker = l.ticker AND b.date = CAST(l.date - INTERVAL 1 YEAR AS DATE)
), yr AS (
  SELECT ticker, year(date) AS year, sum(CAST(pe_ratio * 100 AS HUGEINT)) AS s, count(pe_ratio) AS c
  FROM valuations GROUP BY 1, 2
)
SELECT l.ticker, l.date, l.close, l.pe_ratio, l.eps_ttm, l.pe_source, p.pe_percentile, y.pe_1y_ago,
       CAST(CASE WHEN y.d <> 0 THEN sign(y.n) * sign(y.d) * ((2 * abs(y.n) + abs(y.d)) // (2 * abs(y.d))) END
            * 0.01 AS DECIMAL(16,2)) AS pe_change_pct,
       CAST(CASE WHEN yr.c > 0 THEN sign(yr.s) * ((2 * abs(yr.s) + yr.c) // (2 * yr.c)) END * 0.01 AS DECIMAL(8,2)) AS avg_pe
FROM latest l
LEFT JOIN pct p ON p.ticker = l.ticker AND p.date = l.date
LEFT JOIN yoy y ON y.ticker = l.ticker
LEFT JOIN yr ON yr.ticker = l.ticker AND yr.year = year(l.date)
"""


def _bar_reconciliation_sql() -> str:
    from pemonth.operators.bars import NORMALIZED_BARS_CTE, print_bars_cte

    return "WITH" + print_bars_cte("bars") + "," + NORMALIZED_BARS_CTE + r"""
SELECT coalesce(p.ticker, v.ticker) AS ticker, coalesce(p.date, v.date) AS date,
       p.ticker IS NOT NULL AS in_prints, v.ticker IS NOT NULL AS in_vendor,
       p.close AS close_prints, v.close AS close_vendor,
       CASE WHEN p.close IS NOT NULL AND v.close IS NOT NULL AND v.close <> 0
            THEN (p.close - v.close) / v.close * 100 END AS close_diff_pct,
       p.volume AS volume_prints, v.volume AS volume_vendor
FROM bars p FULL OUTER JOIN normalized v ON v.ticker = p.ticker AND v.date = p.date
"""


BAR_RECONCILIATION_SQL = _bar_reconciliation_sql()
