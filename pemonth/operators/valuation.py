"""Build stage: attach ratios to bars, derive implied EPS, stamp provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pemonth.functions import eps_from_doubles, utc_instant
from pemonth.operators.snapshots import LIVE_SOURCE, UNAVAILABLE
from pemonth.params import RunParams
from pemonth.schemas import BUILT_COLUMNS


def live_replacements(live: DataFrame) -> DataFrame:
    """Live rows that replace history: a ratio that is present and not zero."""
    return live.where(F.col("pe_ratio").isNotNull() & (F.col("pe_ratio") != 0))


def overlay_live(history: DataFrame, live: DataFrame) -> DataFrame:
    """History plus the live current-month ratios, which replace any historical
    value of their (ticker, date). The live side holds at most one row per
    ticker, so the anti-join is planned as a broadcast when it is small."""
    repl = live_replacements(live).select(
        "ticker", "date", "pe_ratio", F.lit(LIVE_SOURCE).alias("pe_source"))
    kept = history.join(repl.select("ticker", "date"), ["ticker", "date"], "left_anti")
    return kept.select("ticker", "date", "pe_ratio", "pe_source").unionByName(repl)


def live_overrides(history: DataFrame, live: DataFrame) -> DataFrame:
    """Where the live ratio replaced or added the current month, with the
    historical value it displaced."""
    repl = live_replacements(live).select(
        "ticker", "date", F.col("pe_ratio").alias("live_ratio"), "resp_id")
    hist = history.select("ticker", "date", F.col("pe_ratio").alias("history_ratio"),
                          F.col("pe_source").alias("history_source"))
    return repl.join(hist, ["ticker", "date"], "left").select(
        "ticker", "history_ratio", "history_source", "live_ratio", "resp_id")


def attach_ratio(bars: DataFrame, ratios: DataFrame) -> DataFrame:
    """Left equi-join on (ticker, date): every bar survives, ratios without a bar
    (mid-month dates included) are dropped, gaps are not filled."""
    return bars.join(ratios, ["ticker", "date"], "left")


def implied_eps(df: DataFrame) -> DataFrame:
    """Adds ``eps_ttm``: close / pe_ratio from the unrounded doubles, half even
    to 4 places, only where the ratio is positive."""
    return df.withColumn("eps_ttm", eps_from_doubles("close", "pe_ratio"))


def stamp_provenance(df: DataFrame, params: RunParams) -> DataFrame:
    """A missing source becomes 'unavailable', every row gets the run's UTC
    timestamp, and the columns take the order the run writes."""
    return df.withColumn("pe_source", F.coalesce("pe_source", F.lit(UNAVAILABLE))) \
        .withColumn("updated_at", utc_instant(params.run_ts)).select(*BUILT_COLUMNS)


def valuation_table(bars: DataFrame, ratios: DataFrame, params: RunParams) -> DataFrame:
    """Monthly bars with ratio, implied EPS, provenance and the run timestamp,
    as one lazy plan: attach, derive, stamp."""
    return (
        attach_ratio(bars, ratios)
        .transform(implied_eps)
        .transform(lambda df: stamp_provenance(df, params))
    )


def unmatched_ratios(ratios: DataFrame, bars: DataFrame) -> DataFrame:
    """Ratio rows that attach to no bar: 'mid_month' or 'no_bar'."""
    return ratios.join(bars.select("ticker", "date"), ["ticker", "date"], "left_anti").select(
        "ticker", "date", "pe_ratio", "pe_source",
        F.when(F.dayofmonth("date") != 1, "mid_month").otherwise("no_bar").alias("why"))


def monthly_valuation_yoy(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Bars with their history ratio, implied EPS and the calendar year-over-year
    change against the same ticker's bar twelve months earlier."""
    from pemonth.operators.analytics import change_pct_double

    cur = attach_ratio(bars.select("ticker", "date", "close"),
                       history.select("ticker", "date", "pe_ratio"))
    prev = cur.select("ticker", F.add_months("date", 12).alias("date"),
                      F.col("pe_ratio").alias("pe_1y_ago"))
    return cur.join(prev, ["ticker", "date"], "left").select(
        "ticker", "date", "close", "pe_ratio",
        eps_from_doubles("close", "pe_ratio").alias("eps_ttm"),
        "pe_1y_ago", change_pct_double("pe_ratio", "pe_1y_ago").alias("pe_change_pct"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements composed from the stage fragments, for the run of
# 2026-06-20 (run time 06:00 UTC).

def _stage_ctes() -> str:
    from pemonth.operators.bars import WINDOW_FILTER, print_bars_cte
    from pemonth.operators.ratios import HISTORY_CTE
    from pemonth.operators.snapshots import LIVE_CTE

    return ("WITH" + print_bars_cte("bars", WINDOW_FILTER) + "," + HISTORY_CTE + "," + LIVE_CTE + r""",
overlay AS (
  SELECT h.ticker, h.date, h.pe_ratio, h.pe_source FROM history h
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.ticker = h.ticker AND l.date = h.date
                    AND l.pe_ratio IS NOT NULL AND l.pe_ratio <> 0)
  UNION ALL
  SELECT ticker, date, pe_ratio, 'nse_live' FROM live WHERE pe_ratio IS NOT NULL AND pe_ratio <> 0
), built AS (
  SELECT b.date, b.ticker, b.open, b.high, b.low, b.close, b.volume, o.pe_ratio,
         CASE WHEN o.pe_ratio > 0 THEN round_even(b.close / o.pe_ratio * 10000, 0) / 10000 END AS eps_ttm,
         coalesce(o.pe_source, 'unavailable') AS pe_source,
         TIMESTAMPTZ '2026-06-20 06:00:00+00' AS updated_at
  FROM bars b LEFT JOIN overlay o ON o.ticker = b.ticker AND o.date = b.date
)""")


OVERLAY_LIVE_SQL = _stage_ctes() + "\nSELECT * FROM overlay"

LIVE_OVERRIDES_SQL = _stage_ctes() + r"""
SELECT l.ticker, h.pe_ratio AS history_ratio, h.pe_source AS history_source, l.pe_ratio AS live_ratio, l.resp_id
FROM live l LEFT JOIN history h ON h.ticker = l.ticker AND h.date = l.date
WHERE l.pe_ratio IS NOT NULL AND l.pe_ratio <> 0
"""

VALUATION_TABLE_SQL = _stage_ctes() + "\nSELECT * FROM built"

RUN_PREVIEW_SQL = _stage_ctes() + r"""
SELECT * FROM built
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 5
ORDER BY ticker, date
"""

UNMATCHED_RATIOS_SQL = _stage_ctes() + r"""
SELECT o.ticker, o.date, o.pe_ratio, o.pe_source, CASE WHEN day(o.date) <> 1 THEN 'mid_month' ELSE 'no_bar' END AS why
FROM overlay o WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = o.ticker AND b.date = o.date)
"""

REFRESH_REPORT_SQL = _stage_ctes() + r""",
per_source AS (
  SELECT ticker, map_from_entries(list(struct_pack(k := pe_source, v := n))) AS source_counts
  FROM (SELECT ticker, pe_source, count(*) AS n FROM built GROUP BY 1, 2) GROUP BY ticker
)
SELECT b.ticker, count(*) AS bars, count(b.pe_ratio) AS with_ratio, min(b.date) AS first_month, max(b.date) AS last_month,
       coalesce(list(b.date ORDER BY b.date) FILTER (WHERE b.pe_ratio IS NULL), []) AS missing_months,
       any_value(p.source_counts) AS source_counts
FROM built b JOIN per_source p ON p.ticker = b.ticker
GROUP BY b.ticker
"""

SERIES_EXTENT_SQL = _stage_ctes() + r"""
SELECT ticker, 'bars' AS series, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker
UNION ALL
SELECT ticker, 'ratios', count(*), min(date), max(date) FROM history GROUP BY ticker
UNION ALL
SELECT ticker, 'stored', count(*), min(date), max(date) FROM valuations GROUP BY ticker
"""


def _yoy_ctes() -> str:
    from pemonth.operators.bars import print_bars_cte
    from pemonth.operators.ratios import HISTORY_CTE

    return "WITH" + print_bars_cte("bars") + "," + HISTORY_CTE + r""",
cur AS (
  SELECT b.ticker, b.date, b.close, h.pe_ratio FROM bars b
  LEFT JOIN history h ON h.ticker = b.ticker AND h.date = b.date
)"""


MONTHLY_VALUATION_YOY_SQL = _yoy_ctes() + r"""
SELECT c.ticker, c.date, c.close, c.pe_ratio,
       CASE WHEN c.pe_ratio > 0 THEN round_even(c.close / c.pe_ratio * 10000, 0) / 10000 END AS eps_ttm,
       p.pe_ratio AS pe_1y_ago,
       CASE WHEN p.pe_ratio <> 0 THEN round((c.pe_ratio - p.pe_ratio) / p.pe_ratio * 100, 2) END AS pe_change_pct
FROM cur c LEFT JOIN cur p ON p.ticker = c.ticker AND p.date = CAST(c.date - INTERVAL 1 YEAR AS DATE)
"""

RECORDS_EXPORT_SQL = _stage_ctes() + r"""
SELECT strftime(date, '%Y-%m-%d') AS date, ticker,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       coalesce(volume, 0) AS volume,
       CASE WHEN isnan(pe_ratio) THEN NULL ELSE pe_ratio END AS pe_ratio,
       CASE WHEN isnan(eps_ttm) THEN NULL ELSE eps_ttm END AS eps_ttm,
       pe_source, strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS updated_at
FROM built
"""
