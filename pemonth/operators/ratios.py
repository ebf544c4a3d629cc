"""History stage: published P/E files, the curated fallback, and the choice between them.

A ticker's published file is used only when it has no malformed date and at
least one row with a valid date and ratio; otherwise its fallback history is used
instead. The two are never mixed within a ticker. The decision is a per-ticker
aggregate joined back to the rows, so it costs one small shuffle by ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pemonth.functions import is_blank, is_iso_date, is_plain_decimal, parse_iso_date, parse_plain_decimal
from pemonth.operators.rows import keep_last

FALLBACK_SOURCE = "nse_official_seed"


def _flagged(history: DataFrame) -> DataFrame:
    return history.select(
        "ticker", "line_no",
        F.col("date").alias("raw_date"), F.col("pe_ratio").alias("raw_ratio"),
        F.col("pe_source").alias("raw_source"),
        is_blank("date").alias("blank_date"),
        is_iso_date("date").alias("valid_date"),
        is_plain_decimal("pe_ratio").alias("valid_ratio"),
    )


def clean_ratios(history: DataFrame) -> DataFrame:
    """Rows whose date and ratio both parse; dates stay as written (not moved
    to month start), repeated dates are all kept, empty source text is NULL."""
    return history.where(is_iso_date("date") & is_plain_decimal("pe_ratio")).select(
        "ticker", "line_no",
        parse_iso_date("date").alias("date"),
        parse_plain_decimal("pe_ratio").alias("pe_ratio"),
        F.when(F.col("pe_source") != "", F.col("pe_source")).alias("pe_source"),
    )


def file_verdicts(history: DataFrame) -> DataFrame:
    """Per ticker with a published file: row counts and whether the file is used."""
    f = _flagged(history)
    malformed = ~F.col("blank_date") & ~F.col("valid_date")
    return f.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("primary_rows"),
        F.count_if(F.col("valid_date") & F.col("valid_ratio")).alias("valid_rows"),
        F.count_if(malformed).alias("malformed_dates"),
    ).withColumn(
        "use_file", (F.col("malformed_dates") == 0) & (F.col("valid_rows") > 0)
    )


def ratio_source_verdict(history: DataFrame, fallback: DataFrame, listings: DataFrame) -> DataFrame:
    """Which history each ticker uses (primary, fallback or none) and why."""
    verdicts = file_verdicts(history)
    fb = fallback.groupBy("ticker").agg(F.count(F.lit(1)).alias("fallback_rows"))
    tickers = (
        listings.select("ticker")
        .unionByName(history.select("ticker"))
        .unionByName(fallback.select("ticker"))
        .distinct()
    )
    t = tickers.join(verdicts, "ticker", "left").join(fb, "ticker", "left")
    zero = F.lit(0).cast("long")
    primary_rows = F.coalesce("primary_rows", zero)
    valid_rows = F.coalesce("valid_rows", zero)
    malformed = F.coalesce("malformed_dates", zero)
    fallback_rows = F.coalesce("fallback_rows", zero)
    used = F.coalesce("use_file", F.lit(False))
    return t.select(
        "ticker",
        F.when(used, "primary").when(fallback_rows > 0, "fallback").otherwise("none").alias("choice"),
        F.when(used, "used").when(primary_rows == 0, "no_file")
        .when(malformed > 0, "malformed_date").otherwise("no_valid_rows").alias("reason"),
        primary_rows.alias("primary_rows"), valid_rows.alias("valid_rows"),
        malformed.alias("malformed_dates"), fallback_rows.alias("fallback_rows"),
    )


def clean_fallback(fallback: DataFrame) -> DataFrame:
    """Fallback rows with a parseable date and a non-NaN ratio; a repeated date
    keeps the larger ratio."""
    return (
        fallback.select(
            "ticker", parse_iso_date("date").alias("date"),
            F.nanvl("pe_ratio", F.lit(None).cast("double")).alias("pe_ratio"),
        )
        .where(F.col("date").isNotNull() & F.col("pe_ratio").isNotNull())
        .groupBy("ticker", "date").agg(F.max("pe_ratio").alias("pe_ratio"))
        .withColumn("pe_source", F.lit(FALLBACK_SOURCE))
    )


def ratio_history_load(history: DataFrame, fallback: DataFrame) -> DataFrame:
    """Per ticker, its cleaned published history if usable, else its fallback.
    One row per (ticker, date); in a used file the largest line_no wins."""
    used = file_verdicts(history).where("use_file").select("ticker")
    primary = keep_last(clean_ratios(history).join(used, "ticker", "left_semi"), ["ticker", "date"], ["line_no"]) \
        .select("ticker", "date", "pe_ratio", "pe_source")
    secondary = clean_fallback(fallback).join(used, "ticker", "left_anti")
    return primary.unionByName(secondary.select("ticker", "date", "pe_ratio", "pe_source"))


def ratio_history_extend(history: DataFrame, live: DataFrame, month) -> DataFrame:
    """A loaded history with the live ratios of finished months (before ``month``) that it
    lacks; a month it has is never replaced. A ticker without history gets its live months."""
    finished = live.where((F.col("date") < F.lit(month)) & (F.col("pe_ratio") != 0))
    added = finished.join(history, ["ticker", "date"], "left_anti")
    columns = ["ticker", "date", "pe_ratio", "pe_source"]
    return history.select(*columns).unionByName(added.select(*columns))


def ratio_quarantine(history: DataFrame) -> DataFrame:
    """Published lines the history stage drops, with the first reason that
    applies: file_unused, blank_date, bad_ratio, superseded."""
    f = _flagged(history).join(file_verdicts(history).select("ticker", "use_file"), "ticker")
    valid = F.col("valid_date") & F.col("valid_ratio")
    w = Window.partitionBy("ticker", "_d").orderBy(F.col("line_no").desc())
    ranked = f.withColumn("_d", F.when(valid, parse_iso_date("raw_date")))
    reason = (
        F.when(~F.col("use_file"), "file_unused")
        .when(F.col("blank_date"), "blank_date")
        .when(~F.col("valid_ratio"), "bad_ratio")
        .when(F.row_number().over(w) > 1, "superseded")
    )
    return ranked.select(
        "ticker", "line_no", F.col("raw_date").alias("date"), F.col("raw_ratio").alias("pe_ratio"),
        F.col("raw_source").alias("pe_source"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def ratio_restatements(history: DataFrame) -> DataFrame:
    """Published (ticker, date) pairs that occur more than once among the clean
    rows, with the first and the kept (last line) value."""
    return (
        clean_ratios(history).groupBy("ticker", "date").agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("pe_ratio", "line_no").alias("first_ratio"),
            F.max_by(F.struct("pe_ratio", "pe_source"), "line_no").alias("k"),
        )
        .where(F.col("versions") > 1)
        .select("ticker", "date", "versions", "first_ratio",
                F.col("k.pe_ratio").alias("kept_ratio"), F.col("k.pe_source").alias("kept_source"))
    )


def ratio_source_drift(history: DataFrame, fallback: DataFrame) -> DataFrame:
    """Months where a ticker has both a published ratio (the kept line of its
    clean rows, whether or not the file is used) and a fallback ratio, with the
    published value's deviation from the curated one in percent."""
    published = (
        clean_ratios(history).groupBy("ticker", "date")
        .agg(F.max_by(F.struct("pe_ratio", "pe_source"), "line_no").alias("p"))
        .select("ticker", "date", F.col("p.pe_ratio").alias("published_ratio"),
                F.col("p.pe_source").alias("published_source"))
    )
    curated = clean_fallback(fallback).select("ticker", "date", F.col("pe_ratio").alias("fallback_ratio"))
    pub, cur = F.col("published_ratio"), F.col("fallback_ratio")
    return published.join(curated, ["ticker", "date"]).select(
        "ticker", "date", "published_ratio", "published_source", "fallback_ratio",
        F.when(cur != 0, F.round((pub - cur) / cur * F.lit(100.0), 2)).alias("drift_pct"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables that state the same results.

CLEAN_RATIOS_SQL = r"""
SELECT ticker, line_no, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
       CAST(trim(pe_ratio) AS DOUBLE) AS pe_ratio, NULLIF(pe_source, '') AS pe_source
FROM ratio_history
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(pe_ratio, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
"""

_FLAGGED = r"""
f AS (
  SELECT *, (date IS NULL OR regexp_full_match(date, '\s*')) AS blank,
         coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) AS vdate,
         coalesce(regexp_full_match(pe_ratio, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false) AS vratio
  FROM ratio_history
), v AS (
  SELECT ticker, count(*) AS primary_rows, count(*) FILTER (WHERE vdate AND vratio) AS valid_rows,
         count(*) FILTER (WHERE NOT blank AND NOT vdate) AS malformed_dates
  FROM f GROUP BY ticker
), used AS (SELECT ticker FROM v WHERE malformed_dates = 0 AND valid_rows > 0)
"""

HISTORY_CTE = _FLAGGED + r""",
primary_rows AS (
  SELECT ticker, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, CAST(trim(pe_ratio) AS DOUBLE) AS pe_ratio,
         NULLIF(pe_source, '') AS pe_source, line_no
  FROM f WHERE vdate AND vratio AND ticker IN (SELECT ticker FROM used)
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_no DESC) = 1
), fallback_rows AS (
  SELECT ticker, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, max(pe_ratio) AS pe_ratio
  FROM ratio_fallback
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND NOT isnan(pe_ratio) AND ticker NOT IN (SELECT ticker FROM used)
  GROUP BY 1, 2
), history AS (
  SELECT ticker, date, pe_ratio, pe_source FROM primary_rows
  UNION ALL SELECT ticker, date, pe_ratio, 'nse_official_seed' FROM fallback_rows
)"""

RATIO_HISTORY_LOAD_SQL = "WITH" + HISTORY_CTE + "\nSELECT * FROM history"

RATIO_SOURCE_VERDICT_SQL = "WITH" + _FLAGGED + r""",
t AS (SELECT ticker FROM listings UNION SELECT ticker FROM ratio_history UNION SELECT ticker FROM ratio_fallback),
fb AS (SELECT ticker, count(*) AS fallback_rows FROM ratio_fallback GROUP BY ticker)
SELECT t.ticker,
       CASE WHEN u.ticker IS NOT NULL THEN 'primary' WHEN coalesce(fb.fallback_rows, 0) > 0 THEN 'fallback' ELSE 'none' END AS choice,
       CASE WHEN u.ticker IS NOT NULL THEN 'used' WHEN coalesce(v.primary_rows, 0) = 0 THEN 'no_file'
            WHEN v.malformed_dates > 0 THEN 'malformed_date' ELSE 'no_valid_rows' END AS reason,
       coalesce(v.primary_rows, 0) AS primary_rows, coalesce(v.valid_rows, 0) AS valid_rows,
       coalesce(v.malformed_dates, 0) AS malformed_dates, coalesce(fb.fallback_rows, 0) AS fallback_rows
FROM t LEFT JOIN v ON v.ticker = t.ticker LEFT JOIN used u ON u.ticker = t.ticker LEFT JOIN fb ON fb.ticker = t.ticker
"""

RATIO_QUARANTINE_SQL = "WITH" + _FLAGGED + r""",
r AS (
  SELECT f.*, f.ticker IN (SELECT ticker FROM used) AS use_file,
         row_number() OVER (PARTITION BY f.ticker, CASE WHEN vdate AND vratio THEN try_strptime(date, '%Y-%m-%d') END
                            ORDER BY line_no DESC) AS rn
  FROM f
), q AS (
  SELECT ticker, line_no, date, pe_ratio, pe_source,
         CASE WHEN NOT use_file THEN 'file_unused' WHEN blank THEN 'blank_date' WHEN NOT vratio THEN 'bad_ratio'
              WHEN rn > 1 THEN 'superseded' END AS reason
  FROM r
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

RATIO_RESTATEMENTS_SQL = r"""
WITH c AS (
  SELECT ticker, line_no, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         CAST(trim(pe_ratio) AS DOUBLE) AS pe_ratio, NULLIF(pe_source, '') AS pe_source
  FROM ratio_history
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(pe_ratio, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
)
SELECT ticker, date, count(*) AS versions, arg_min(pe_ratio, line_no) AS first_ratio,
       arg_max(pe_ratio, line_no) AS kept_ratio, arg_max(pe_source, line_no) AS kept_source
FROM c GROUP BY ticker, date HAVING count(*) > 1
"""

RATIO_SOURCE_DRIFT_SQL = r"""
WITH c AS (
  SELECT ticker, line_no, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         CAST(trim(pe_ratio) AS DOUBLE) AS pe_ratio, NULLIF(pe_source, '') AS pe_source
  FROM ratio_history
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(pe_ratio, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
), p AS (
  SELECT ticker, date, arg_max(pe_ratio, line_no) AS published_ratio, arg_max(pe_source, line_no) AS published_source
  FROM c GROUP BY 1, 2
), fb AS (
  SELECT ticker, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, max(pe_ratio) AS fallback_ratio
  FROM ratio_fallback
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND NOT isnan(pe_ratio)
  GROUP BY 1, 2
)
SELECT p.ticker, p.date, p.published_ratio, p.published_source, fb.fallback_ratio,
       CASE WHEN fb.fallback_ratio <> 0 THEN round((p.published_ratio - fb.fallback_ratio) / fb.fallback_ratio * 100, 2) END AS drift_pct
FROM p JOIN fb ON fb.ticker = p.ticker AND fb.date = p.date
"""
