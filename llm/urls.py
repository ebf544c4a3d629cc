"""URL filtering by rules and, where none fits, by two character language models.

One model learns the URLs that the rules accept, the other those that they reject. Each is
a Markov model of variable order: the chance of a character after the last four mixes in
what shorter contexts say, the more so the less a context has been seen. A URL's score is
the difference of the two log-likelihoods, divided by its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pemonth.session import materialize

#: Verdict, host, path. A rule also fits subdomains and longer paths; the longest wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Characters before the one that is predicted.
ORDER = 4
#: Characters that a model expects without having seen any.
ALPHABET = 96
#: Characters of a text that are cut into contexts at once.
STRETCH = 256
_START = "\x02"
_CLASSES = ("allow", "block")


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty without `://` and for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def model_text(url: Column | str) -> Column:
    """What the models read: all behind `://`, A-Z lower-cased in the host, the rest in lower
    case; empty without `://` and for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    return F.concat(split_url(url)[0], F.lower(rest))


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith(f".{h}")) & path.startswith(p) for _, h, p in ordered]
    pick = lambda values: F.coalesce(*(F.when(fit, F.lit(v)) for fit, v in zip(fits, values)))
    return pick([h + p for _, h, p in ordered]), pick([v for v, _, _ in ordered])


def _grams(text: Column) -> Column:
    """Every character with the ORDER before it; the start is padded. A long text is cut into
    overlapping stretches first, as a place in a text is found by counting from its start."""
    padded = F.concat(F.lit(_START * ORDER), text)
    starts = F.sequence(F.lit(1), F.length(padded), F.lit(STRETCH))
    stretches = F.filter(F.transform(starts, lambda at: F.substr(padded, at, F.lit(STRETCH + ORDER))), lambda x: F.length(x) > ORDER)
    return F.flatten(F.transform(stretches, lambda x: F.transform(F.sequence(F.lit(1), F.length(x) - ORDER), lambda k: F.substr(x, k, F.lit(ORDER + 1)))))


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): how much likelier a gram's last character is among accepted URLs.

    `grams` has every gram that is to be scored, with its counts in both classes. The mix
    of orders weighs a context's count against the number of different characters seen
    after it; a context never seen leaves all to the shorter one."""
    known = grams
    for name in _CLASSES:
        known = known.withColumn(f"p_{name}", F.lit(1 / ALPHABET))
    for order in range(ORDER + 1):
        suffix, context = F.right("gram", F.lit(order + 1)), F.substr("suffix", F.lit(1), F.lit(order))
        counts = grams.groupBy(suffix.alias("suffix")).agg(*(F.sum(c).alias(c) for c in _CLASSES)).withColumn("context", context)
        seen = [F.sum(c).alias(f"n_{c}") for c in _CLASSES] + [F.sum((F.col(c) > 0).cast("long")).alias(f"t_{c}") for c in _CLASSES]
        tables = counts.join(counts.groupBy("context").agg(*seen), "context").drop("context")
        known = known.drop(*_CLASSES).withColumn("suffix", suffix).join(tables, "suffix")
        for c in _CLASSES:
            n, t, p = F.col(f"n_{c}"), F.col(f"t_{c}"), F.col(f"p_{c}")
            known = known.withColumn(f"p_{c}", F.when(n > 0, (F.col(c) + t * p) / (n + t)).otherwise(p))
        known = known.select("gram", *_CLASSES, *(f"p_{c}" for c in _CLASSES))
    return known.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule, verdict and score to every page; columns of those names are
    replaced. A URL that a rule fits gets the rule's verdict, any other is allowed if its
    score reaches the threshold: the place between the scores of accepted and rejected URLs
    that lies as many standard deviations from the one mean as from the other.

    Null URLs and those without `://` have an empty host and path and the score 0. If the rules accept or
    reject nothing at all, the threshold is 0. Repeated rows are judged alike."""
    host, path = split_url("url")
    pages = pages.drop("host", "path", "rule", "verdict", "score").withColumns({"host": host, "path": path})
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    text = model_text("url").alias("_text")
    urls = pages.select(text, verdict.alias("_rule_verdict")).groupBy("_text").agg(
        F.max("_rule_verdict").alias("known"), *(F.sum((F.col("_rule_verdict") == c).cast("long")).alias(c) for c in _CLASSES)
    )
    urls = materialize(urls.na.fill(0, list(_CLASSES)).withColumn("url_id", F.monotonically_increasing_id()), "urls")
    spread = urls.select("url_id", *_CLASSES, F.explode(_grams(F.col("_text"))).alias("gram"))
    grams = materialize(spread.groupBy("gram").agg(*(F.sum(c).alias(c) for c in _CLASSES)), "url-grams")
    ratios = materialize(log_ratios(grams), "url-ratios")
    # Spark would take the characters of all URLs to be as small as the URLs, and broadcast them.
    scores = spread.select("url_id", "gram").hint("merge").join(ratios, "gram").groupBy("url_id").agg(F.avg("ratio").alias("score"))
    scored = materialize(urls.join(scores, "url_id", "left").withColumn("score", F.coalesce("score", F.lit(0.0))), "url-scores")
    known = {r.known: (r.mean, r.spread + 1e-9) for r in scored.where("known is not null").groupBy("known").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    threshold = 0.0
    if len(known) == 2:
        (a, s), (b, t) = (known[c] for c in _CLASSES)
        threshold = (a * t + b * s) / (s + t)
    chosen = F.coalesce(verdict, F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    joined = pages.withColumn("_text", text).join(scored.select("_text", "score"), "_text").drop("_text")
    return joined.withColumns({"rule": rule, "verdict": chosen})


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, the rule that fits it and whether the page is allowed."""
    judged = judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
