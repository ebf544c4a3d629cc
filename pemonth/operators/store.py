"""Write stage: constraint checks, conversion to stored types, keyed upsert.

The stored table holds one row per (ticker, date) at monthly grain, so it is
orders of magnitude smaller than the prints it is built from. Merges are
expressed as joins on the key; Spark plans them as sort-merge joins on
(ticker, date), or broadcasts when the update side is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pemonth.functions import eps_from_doubles, month_start, nan_to_null, utc_instant
from pemonth.schemas import EPS, PRICE, RATIO, STORED_COLUMNS

KEY = ["ticker", "date"]
# Columns of a built row and the stored decimal type each one must fit.
DECIMAL_COLUMNS = [
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
    ("pe_ratio", RATIO), ("eps_ttm", EPS),
]
COMPARED = ["open", "high", "low", "close", "volume", "pe_ratio", "eps_ttm", "pe_source"]


def constraint_violations(built: DataFrame) -> DataFrame:
    """Built rows the stored table would refuse, one row per (ticker, date, rule, col):
    duplicate_key, null_required, not_month_start, overflow."""
    dup = (
        built.groupBy(*KEY).count().where("count > 1")
        .select(*KEY, F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("col"),
                F.lit(None).cast("string").alias("value"))
    )
    checks = []
    for c in ("date", "ticker"):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("null_required").alias("rule"),
                                                        F.lit(c).alias("col"), F.lit(None).cast("string").alias("value"))))
    close = F.col("close")
    checks.append(F.when(close.isNull() | F.isnan(close), F.struct(
        F.lit("null_required").alias("rule"), F.lit("close").alias("col"), close.cast("string").alias("value"))))
    checks.append(F.when(F.col("date") != month_start("date"), F.struct(
        F.lit("not_month_start").alias("rule"), F.lit("date").alias("col"), F.col("date").cast("string").alias("value"))))
    for c, t in DECIMAL_COLUMNS:
        v = nan_to_null(F.col(c))
        checks.append(F.when(v.isNotNull() & v.try_cast(t).isNull(), F.struct(
            F.lit("overflow").alias("rule"), F.lit(c).alias("col"), F.col(c).cast("string").alias("value"))))
    row_rules = (
        built.select(*KEY, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        .select(*KEY, "v.rule", "v.col", "v.value")
    )
    return dup.unionByName(row_rules).dropDuplicates(["ticker", "date", "rule", "col"])


def passing_rows(built: DataFrame, violations: DataFrame) -> DataFrame:
    """Built rows with no reported violation (NULL keys compare as equal)."""
    bad = violations.select(*KEY).distinct()
    cond = [built[k].eqNullSafe(bad[k]) for k in KEY]
    return built.join(bad, cond, "left_anti")


def quarantined_rows(built: DataFrame, violations: DataFrame) -> DataFrame:
    """Built rows that are not written, each with the list of rules it breaks."""
    rules = violations.groupBy(*KEY).agg(F.sort_array(F.collect_set(
        F.concat_ws(":", "rule", F.coalesce("col", F.lit(""))))).alias("rules"))
    cond = [built[k].eqNullSafe(rules[k]) for k in KEY]
    return built.join(rules, cond, "inner").select(built["*"], rules["rules"])


def conform_to_table(built: DataFrame, keep_raw_close: bool = False) -> DataFrame:
    """Built rows converted to the stored types: decimals rounded half away from
    zero, NaN as NULL, a NULL volume as 0. No id yet. ``keep_raw_close`` carries
    the unrounded close along for an EPS recomputed during the merge."""
    cols = {c: nan_to_null(c).try_cast(t) for c, t in DECIMAL_COLUMNS}
    extra = [F.col("close").alias("_close_raw")] if keep_raw_close else []
    return built.select(*extra,
        "date", "ticker", cols["open"].alias("open"), cols["high"].alias("high"),
        cols["low"].alias("low"), cols["close"].alias("close"),
        F.coalesce(F.col("volume").cast("long"), F.lit(0).cast("long")).alias("volume"),
        cols["pe_ratio"].alias("pe_ratio"), cols["eps_ttm"].alias("eps_ttm"),
        "pe_source", F.col("updated_at").cast("timestamp").alias("updated_at"),
    )


def sanitize_nulls(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every floating column; ``volume`` becomes a whole
    number, 0 when missing or not numeric, with fractions cut off."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == "volume":
            as_double = nan_to_null(c.try_cast("double"))
            cols.append(F.coalesce(as_double.try_cast("long"), F.lit(0).cast("long")).alias(f.name))
        elif f.dataType.typeName() in ("double", "float"):
            cols.append(nan_to_null(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def assign_new_ids(rows: DataFrame, floor: int) -> DataFrame:
    """Ids for keys that have none: the numbers that follow ``floor``, by date and
    ticker, without gaps. Rows are numbered within their month, after the count of new
    rows in earlier months; only those counts, one for each month, meet in one task."""
    new = F.col("id").isNull()
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.where(new).groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("date", new).orderBy("ticker"))
    return rows.withColumn("_place", place).join(offsets, "date", "left") \
        .withColumn("id", F.coalesce("id", F.lit(floor) + F.col("_offset") + F.col("_place"))).drop("_place", "_offset")


def id_floor(table: DataFrame) -> int:
    """The largest id in use (0 for an empty table): new ids go above it."""
    top = table.agg(F.max("id").alias("m")).first()
    return int(top.m) if top is not None and top.m is not None else 0


def keyed_upsert(stored: DataFrame, updates: DataFrame, keep_known_ratio: bool = False,
                 given: DataFrame | None = None) -> DataFrame:
    """Merge converted updates into the stored table by (ticker, date).

    Keys without an update keep every value. An updated key takes all supplied
    columns, NULLs included, and keeps its id; a new key gets a fresh id above
    the stored maximum. With ``keep_known_ratio`` a NULL update ratio keeps the
    stored ratio and source, and EPS is recomputed from the update's close.
    Applying the same updates twice gives the same table as once. Keys that are
    new to ``stored`` but have an id in the table ``given`` keep that one."""
    # One stored row per key answers for it (the lowest id if a key repeats),
    # so an updated key always comes out as a single row.
    first = F.min_by(F.struct("id", "pe_ratio", "pe_source"), "id")
    old = stored.groupBy(*KEY).agg(first.alias("_o")).select(
        *KEY, F.col("_o.id").alias("id"), F.col("_o.pe_ratio").alias("_old_pe"), F.col("_o.pe_source").alias("_old_src"))
    merged = updates.join(old, KEY, "left")
    floor = id_floor(stored)
    if given is not None:
        ids = given.groupBy(*KEY).agg(F.min("id").alias("_given"))
        merged = merged.join(ids, KEY, "left").withColumn("id", F.coalesce("id", "_given")).drop("_given")
        floor = max(floor, id_floor(given))
    if keep_known_ratio:
        keep = F.col("pe_ratio").isNull() & F.col("_old_pe").isNotNull()
        close = F.col("_close_raw") if "_close_raw" in updates.columns else F.col("close").cast("double")
        merged = merged.select(
            *[c for c in merged.columns if c not in ("pe_ratio", "pe_source", "eps_ttm")],
            F.when(keep, F.col("_old_pe")).otherwise(F.col("pe_ratio")).alias("pe_ratio"),
            F.when(keep, F.col("_old_src")).otherwise(F.col("pe_source")).alias("pe_source"),
            F.when(keep, eps_from_doubles(close, F.col("_old_pe").cast("double")).try_cast(EPS))
            .otherwise(F.col("eps_ttm")).alias("eps_ttm"),
        )
    with_ids = assign_new_ids(merged, floor)
    untouched = stored.join(updates.select(*KEY), KEY, "left_anti")
    return untouched.select(*STORED_COLUMNS).unionByName(with_ids.select(*STORED_COLUMNS))


def versions(tables: list[tuple[dt.datetime | None, DataFrame]]) -> DataFrame:
    """The states of each key in a series of tables, oldest first and each with its time: one
    row for every unbroken stretch, numbered from 1, with the time that brought it (NULL for
    the first table) and the time that replaced it (NULL if it still holds). Of rows that
    repeat a key the one with the lowest id counts. All rows of a key meet in one shuffle,
    which serves both the choice of the row and the comparison of the states."""
    state = F.min_by(F.struct(*COMPARED), "id").alias("state")
    each = None
    for k, (ts, table) in enumerate(tables):
        at = F.lit(None).cast("timestamp") if ts is None else utc_instant(ts)
        rows = table.select(*KEY, "id", *COMPARED, F.lit(k).alias("run"), at.alias("valid_from"))
        each = rows if each is None else each.unionByName(rows)
    in_order = Window.partitionBy(*KEY).orderBy("run")
    before = F.lag("state").over(in_order)
    changed = F.row_number().over(in_order).eqNullSafe(1) | ~F.col("state").eqNullSafe(before)
    stretches = each.repartition(*KEY).groupBy(*KEY, "run", "valid_from").agg(state).withColumn("changed", changed).where("changed")
    return stretches.select(*KEY, F.row_number().over(in_order).alias("version"), "valid_from",
                            F.lead("valid_from").over(in_order).alias("valid_to"), "state.*")


def change_set(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """What an upsert would do to each key: insert, keep, unchanged or update,
    with the compared columns that change, in table order."""
    first = F.min_by(F.struct(*COMPARED), "id")
    one = stored.groupBy(*KEY).agg(first.alias("_o")).select(*KEY, "_o.*")
    a = one.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in COMPARED], F.lit(True).alias("_s"))
    b = updates.select(*KEY, *[F.col(c).alias(f"u_{c}") for c in COMPARED], F.lit(True).alias("_u"))
    j = a.join(b, KEY, "full")
    diffs = F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"u_{c}")), F.lit(c)) for c in COMPARED])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    action = (
        F.when(F.col("_s").isNull(), "insert").when(F.col("_u").isNull(), "keep")
        .when(F.size(changed) == 0, "unchanged").otherwise("update")
    )
    return j.select(*KEY, action.alias("action"),
                    F.when(action == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed"))
