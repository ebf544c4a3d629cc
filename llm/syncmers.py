"""Document fingerprints from closed syncmers.

A run of K words is an anchor if, of the S-word runs inside it, the one with the smallest
hash lies at an edge. Whether it is one depends on its own words alone, so an edit moves no
anchor elsewhere, and equal passages have equal anchors at equal distances. About two of
seven places are anchors. A fingerprint holds all anchors of a text and their places.

Everything here is a column expression and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words of an anchor and of the runs inside it.
K, S = 8, 2
#: Ids are sorted in ranges of about so many rows, in no fewer ranges than this.
RANGE_ROWS, RANGES = 20_000, 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column | str) -> Column:
    """A text's anchors in their order, each with its hash and the number of its first word,
    from 0. Words are runs without white space; a text without an anchor, as short ones may
    be, has one for all its words, and one without words has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    anchor = lambda hashed, at: F.struct(hashed.alias("hash"), at.cast("int").alias("at"))
    inside = K - S + 1

    def closed(runs: Column) -> Column:
        def test(first: Column, at: Column) -> Column:
            last = F.get(runs, at + inside - 1)
            edge = F.least(first, last) <= F.array_min(F.slice(runs, at + 1, inside))
            return F.when(edge, anchor(F.xxhash64(F.slice(runs, at + 1, inside)), at))

        return F.array_compact(F.transform(F.slice(runs, 1, F.greatest(F.size(runs) - inside + 1, F.lit(0))), test))

    def cut(words: Column) -> Column:
        runs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda x, y: F.xxhash64(x, y))
        whole = F.filter(F.array(anchor(F.xxhash64(words), F.lit(0))), lambda _: F.size(words) > 0)
        return _let(_let(runs, closed), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    return _let(words, cut)


def as_text(prints: Column) -> Column:
    """A fingerprint as text: for each anchor its place and its hash in hex, as in `0:9f3c 5:77ab`."""
    return F.array_join(F.transform(prints, lambda x: F.concat(x["at"].cast("string"), F.lit(":"), F.lower(F.hex(x["hash"])))), " ")


def _steps(prints: Column) -> Column:
    """A hash for each anchor, of itself, the one before it and their distance, ascending."""

    def step(prints: Column) -> Column:
        before = lambda at: F.get(prints, at - 1)
        return F.transform(prints, lambda x, at: F.xxhash64(before(at)["hash"], x["at"] - before(at)["at"], x["hash"]))

    return F.sort_array(_let(prints, step))


def _common(one: Column, other: Column) -> Column:
    """How many values two ascending arrays have in common, repeated ones as often as both
    have them: one walk along both."""

    def walk(at: Column, _: Column) -> Column:
        x, y = F.get(one, at["one"]), F.get(other, at["other"])
        go = lambda a, b, c: F.struct((at["one"] + a).alias("one"), (at["other"] + b).alias("other"), (at["n"] + c).alias("n"))
        return F.when(x == y, go(1, 1, 1)).when(x < y, go(1, 0, 0)).otherwise(go(0, 1, 0))

    start = F.struct(*(F.lit(0).alias(c) for c in ("one", "other", "n")))
    return F.aggregate(F.sequence(F.lit(1), F.size(one) + F.size(other)), start, walk, lambda at: at["n"])


def likeness(one: Column, other: Column) -> Column:
    """The share of anchors that match in two texts, 0 to 1: twice the matching ones over the
    sum of both. An anchor matches if the other text has it at the same distance from the same
    anchor before it. So a passage counts wherever it stands, and each cut or seam costs a
    little. Two texts without words are alike."""
    common = _let(_steps(one), lambda x: _let(_steps(other), lambda y: _common(x, y)))
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2 * common / total)


def with_next(docs: DataFrame, columns: list[str], order: str = "doc_id") -> DataFrame:
    """Add `next_<column>` from the following row by `order`; the last is followed by the
    first. Rows are sorted within ranges of ids, each a task's work; the first row of a range
    also visits the range before. Equal ids follow each other by a hash of the columns, and
    null ids come before all others."""
    ranges = max(RANGES, docs.count() // RANGE_ROWS)
    bounds = docs.agg(F.percentile_approx(order, [k / ranges for k in range(ranges)], 20 * ranges).alias("b"), F.min(order).alias("low")).first()
    if bounds.low is None:
        bounds_list = []
    else:
        bounds_list = sorted({bounds.low, *bounds.b})
    at = F.size(F.filter(F.array(*map(F.lit, bounds_list)).cast("array<bigint>"), lambda b: b <= F.col(order)))
    own = F.when(F.col(order).isNull(), 0).otherwise(at)
    opens = F.col(order).isin(bounds_list) if bounds_list else F.lit(False)
    first = F.col(order) == bounds.low if bounds_list else F.lit(True)
    places = F.filter(
        F.array(
            F.struct(own.alias("range"), F.lit(0).alias("visit")),
            F.when(opens, F.struct((own - 1).alias("range"), F.lit(1).alias("visit"))),
            F.when(first, F.struct(F.lit(len(bounds_list)).alias("range"), F.lit(2).alias("visit"))),
        ),
        lambda p: p.isNotNull(),
    )
    window = Window.partitionBy("_at.range").orderBy("_at.visit", order, F.xxhash64(*columns))
    spread = docs.select("*", F.explode(places).alias("_at"))
    return spread.select("*", *(F.lead(c).over(window).alias(f"next_{c}") for c in columns)).where("_at.visit = 0").drop("_at")


def edited_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, text, prints, edited, next_prints): each text beside one whose last
    quarter of characters is replaced by as many from the start of the next document."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(docs, ["text"])
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - quarter), F.substr("next_text", F.lit(1), quarter))
    return both.select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprint("text").alias("prints"), edited.alias("edited"), fingerprint("next_text").alias("next_prints"))


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint against that of an edited copy and of the next document:
    the first likeness should be high, the second low."""
    texts = edited_texts(spark.read.parquet(f"{root}/documents.parquet"))
    prints = texts.withColumn("edited_prints", fingerprint("edited"))
    return prints.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("prints")).alias("fingerprint"),
        as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )
