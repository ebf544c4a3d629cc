"""Prices, earnings and ratios over the long run.

All but ``daily_valuation`` read the stored monthly table, where a ticker has at most
twelve rows a year, so windows by ticker stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pemonth.functions import month_start
from pemonth.operators.bars import counted_prints, print_order

MONTHS_KNOWN = 12  # how long earnings stay in use without newer ones
BEAR_MARKET_PCT = 20


def daily_valuation(ticks: DataFrame, table: DataFrame) -> DataFrame:
    """Each trading day's close over the newest earnings per share known by then: those of
    the newest stored row with a ratio in the twelve months before the day's month.

    Every stored row is laid out under the months that may use it, and the newest one in each
    month stays. So days meet their earnings by equal keys, not by a search over dates."""
    days = counted_prints(ticks).where("price IS NOT NULL AND NOT isnan(price)") \
        .groupBy("ticker", F.to_date("ts").alias("date")).agg(F.max_by("price", print_order()).alias("close"))
    used_in = F.explode(F.transform(F.sequence(F.lit(1), F.lit(MONTHS_KNOWN)), lambda k: F.add_months(month_start("date"), k)))
    known = table.where("pe_ratio IS NOT NULL").select("ticker", "date", "eps_ttm", used_in.alias("month")) \
        .groupBy("ticker", "month").agg(F.max(F.struct("date", "eps_ttm")).alias("known"))
    eps = F.col("known.eps_ttm")
    return days.withColumn("month", month_start("date")).join(known, ["ticker", "month"], "left").select(
        "ticker", "date", "close", F.col("known.date").alias("eps_date"), eps.alias("eps_ttm"),
        F.when(eps > 0, F.col("close") / eps.cast("double")).alias("pe_ratio"))


def ten_year_ratio(table: DataFrame, years: int = 10) -> DataFrame:
    """Each stored month's close over the mean earnings of the trailing ten years, losses
    included. Earnings are close / ratio wherever there is a ratio other than zero."""
    # Days counted as if each month had 32 of them: a calendar distance that needs no month lengths.
    day = (F.year("date") * 12 + F.month("date")) * 32 + F.day("date")
    window = Window.partitionBy("ticker").orderBy(day).rangeBetween(1 - years * 12 * 32, 0)
    close = F.col("close").cast("double")
    earnings = F.when(F.col("pe_ratio") != 0, close / F.col("pe_ratio").cast("double"))
    means = table.select("ticker", "date", "close", "pe_ratio", F.count(earnings).over(window).alias("months"),
                         F.avg(earnings).over(window).alias("mean_earnings"))
    return means.withColumn("long_ratio", F.when(F.col("mean_earnings") > 0, close / F.col("mean_earnings")))


def price_change_drivers(table: DataFrame) -> DataFrame:
    """How much of each year's price change came from earnings and how much from the ratio, in
    log points, which add up. A year runs from the newest row before it to its own newest row;
    only rows with a positive close and ratio count, and a year without any is spanned."""
    ends = table.where("close > 0 AND pe_ratio > 0").groupBy("ticker", F.year("date").alias("year")) \
        .agg(F.max(F.struct("date", F.col("close").cast("double").alias("close"), F.col("pe_ratio").cast("double").alias("pe"))).alias("end"))
    spans = ends.withColumn("start", F.lag("end").over(Window.partitionBy("ticker").orderBy("year"))).where("start IS NOT NULL")

    def points(end, start):
        return F.log(end / start) * 100

    return spans.select(
        "ticker", "year", F.col("start.date").alias("start_date"), F.col("end.date").alias("end_date"),
        points(F.col("end.close"), F.col("start.close")).alias("price_points"),
        points(F.col("end.close") / F.col("end.pe"), F.col("start.close") / F.col("start.pe")).alias("earnings_points"),
        points(F.col("end.pe"), F.col("start.pe")).alias("ratio_points"))


def price_declines(table: DataFrame, least_pct: int = BEAR_MARKET_PCT) -> DataFrame:
    """Every fall of at least ``least_pct`` percent from a high: peak, lowest close (the earliest
    of equal ones), and the first month that closed at the peak's price again, if any did.

    Each row that closes at or above all before it starts a new stretch. A stretch is then a
    high and the decline from it, and ends where the next one starts."""
    by_date = Window.partitionBy("ticker").orderBy("date")
    rows = table.where("close > 0").select("ticker", "date", "close", "pe_ratio", F.max("close").over(by_date).alias("high"))
    stretches = rows.withColumn("stretch", F.sum((F.col("close") == F.col("high")).cast("int")).over(by_date)) \
        .groupBy("ticker", "stretch").agg(F.min(F.struct("date", "close", "pe_ratio")).alias("peak"),
                                          F.min(F.struct("close", "date", "pe_ratio")).alias("trough"))
    ended = stretches.withColumn("recovered_on", F.lead("peak.date").over(Window.partitionBy("ticker").orderBy("stretch")))
    fall = F.col("peak.close") - F.col("trough.close")
    return ended.where((fall > 0) & (fall * 100 >= F.col("peak.close") * least_pct)).select(
        "ticker", F.col("peak.date").alias("peak_date"), F.col("peak.close").alias("peak_close"), F.col("peak.pe_ratio").alias("peak_pe"),
        F.col("trough.date").alias("trough_date"), F.col("trough.close").alias("trough_close"), F.col("trough.pe_ratio").alias("trough_pe"),
        (fall.cast("double") / F.col("peak.close").cast("double") * 100).alias("fall_pct"), "recovered_on")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state the same results.

DAILY_VALUATION_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, seq
           ORDER BY landed_at DESC, price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM ticks
), days AS (
  SELECT ticker, CAST(ts AS DATE) AS date, last(price ORDER BY ts, seq) AS close
  FROM ranked WHERE rn = 1 AND price IS NOT NULL AND NOT isnan(price) GROUP BY 1, 2
), matched AS (
  SELECT d.*, v.date AS eps_date, v.eps_ttm
  FROM days d LEFT JOIN valuations v ON v.ticker = d.ticker AND v.pe_ratio IS NOT NULL
   AND v.date < date_trunc('month', d.date) AND v.date >= date_trunc('month', d.date) - INTERVAL 12 MONTH
  QUALIFY row_number() OVER (PARTITION BY d.ticker, d.date ORDER BY v.date DESC NULLS LAST, v.eps_ttm DESC NULLS LAST) = 1
)
SELECT ticker, date, close, eps_date, eps_ttm, CASE WHEN eps_ttm > 0 THEN close / CAST(eps_ttm AS DOUBLE) END AS pe_ratio
FROM matched
"""

TEN_YEAR_RATIO_SQL = r"""
WITH means AS (
  SELECT a.id, a.ticker, a.date, a.close, a.pe_ratio, count(b.e) AS months, avg(b.e ORDER BY b.date) AS mean_earnings
  FROM valuations a LEFT JOIN (
    SELECT ticker, date, CASE WHEN pe_ratio <> 0 THEN CAST(close AS DOUBLE) / CAST(pe_ratio AS DOUBLE) END AS e FROM valuations
  ) b ON b.ticker = a.ticker AND b.date <= a.date AND b.date > a.date - INTERVAL 10 YEAR
  GROUP BY ALL
)
SELECT ticker, date, close, pe_ratio, months, mean_earnings,
       CASE WHEN mean_earnings > 0 THEN CAST(close AS DOUBLE) / mean_earnings END AS long_ratio
FROM means
"""

PRICE_CHANGE_DRIVERS_SQL = r"""
WITH usable AS (
  SELECT ticker, year(date) AS year, date, CAST(close AS DOUBLE) AS c, CAST(pe_ratio AS DOUBLE) AS p
  FROM valuations WHERE close > 0 AND pe_ratio > 0
), ends AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY date DESC, c DESC, p DESC) = 1
)
SELECT e.ticker, CAST(e.year AS INTEGER) AS year, s.date AS start_date, e.date AS end_date,
       100 * ln(e.c / s.c) AS price_points, 100 * ln((e.c / e.p) / (s.c / s.p)) AS earnings_points, 100 * ln(e.p / s.p) AS ratio_points
FROM ends e JOIN ends s ON s.ticker = e.ticker
 AND s.year = (SELECT max(o.year) FROM ends o WHERE o.ticker = e.ticker AND o.year < e.year)
"""

PRICE_DECLINES_SQL = r"""
WITH v AS (
  SELECT *, lead(close) OVER w AS next_close, max(close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM valuations WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
), peaks AS (
  SELECT p.ticker, p.date, p.close, p.pe_ratio,
         (SELECT min(r.date) FROM v r WHERE r.ticker = p.ticker AND r.date > p.date AND r.close >= p.close) AS recovered_on
  FROM v p WHERE p.next_close < p.close AND (p.before IS NULL OR p.close >= p.before)
), lows AS (
  SELECT p.*, t.date AS trough_date, t.close AS trough_close, t.pe_ratio AS trough_pe
  FROM peaks p JOIN v t ON t.ticker = p.ticker AND t.date > p.date AND (p.recovered_on IS NULL OR t.date < p.recovered_on)
  QUALIFY row_number() OVER (PARTITION BY p.ticker, p.date ORDER BY t.close, t.date) = 1
)
SELECT ticker, date AS peak_date, close AS peak_close, pe_ratio AS peak_pe, trough_date, trough_close, trough_pe,
       CAST(close - trough_close AS DOUBLE) / CAST(close AS DOUBLE) * 100 AS fall_pct, recovered_on
FROM lows WHERE trough_close * 5 <= close * 4
"""
