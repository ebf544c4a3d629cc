"""Live stage: landed replies of a market snapshot service.

A reply body is parsed once into a VARIANT, its ``data`` array is exploded with
positions, and every entry is reduced to (name, first usable ratio alias). The
per-reply reduction runs as a partial aggregate inside the partition that holds
the reply, so only one small row per (reply, name) is shuffled; the join with
the listings comes after that reduction.

VARIANT keeps JSON types apart (the number 0 and the text "0" differ, and
``pe`` and ``PE`` are different paths), which the alias rules depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pemonth.functions import month_start, utc_instant, utc_month
from pemonth.functions.columns import NUMERIC_TEXT
from pemonth.params import RunParams

LIVE_SOURCE = "nse_live"
UNAVAILABLE = "unavailable"
NAME_FIELDS = ("indexSymbol", "index")  # where an entry names its instrument, in order
RATIO_FIELDS = ("pe", "trailingPE", "PE")  # where an entry gives its ratio, in order
LARGE_BODY = 8 << 20  # bytes from which a reply may not fit into one variant


def is_usable(status="status", content_type="content_type"):
    """No HTTP error and a content type containing 'json' or 'javascript'
    (case-sensitive; a NULL type fails)."""
    ct = F.col(content_type)
    return (F.col(status) < 400) & (ct.contains("json") | ct.contains("javascript")).eqNullSafe(True)


def usable_responses(responses: DataFrame) -> DataFrame:
    return responses.where(is_usable())


def _field(entry: str, name: str):
    return F.expr(f"try_variant_get({entry}, '$.{name}', 'variant')")


def _entry_name(entry: str):
    """First of the name fields that is a non-empty string, upper-cased."""
    options = []
    for name in NAME_FIELDS:
        v = _field(entry, name)
        text = F.try_variant_get(v, "$", "string")
        options.append(F.when((F.schema_of_variant(v) == "STRING") & (text != ""), text))
    return F.upper(F.coalesce(*options))


def _taken(v):
    """A ratio field counts when present and not null, false, zero, or an empty text, array
    or object."""
    kind = F.schema_of_variant(v)
    empty_list = kind.startswith("ARRAY") & (F.try_variant_get(v, "$", "string") == "[]")
    as_double = F.try_variant_get(v, "$", "double")
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    falsy = (
        (kind == "VOID")
        | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | ((kind == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | (is_number & (as_double == 0))
        | empty_list | (kind == "OBJECT<>")
    )
    return v.isNotNull() & ~falsy.eqNullSafe(True)


def _ratio_value(v):
    """The number an accepted ratio field holds: numbers as they are, text read
    as a number, true as 1; NULL when unreadable, NaN or infinite."""
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    number = (
        F.when(kind == "STRING", F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double")))
        .when(kind == "BOOLEAN", F.lit(1.0))
        .when(kind.isin("OBJECT", "ARRAY") | kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None))
        .otherwise(F.try_variant_get(v, "$", "double"))
    )
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def _parsed():
    """The body as a variant; NULL if it is not one valid JSON value. A parser stops behind
    the first value, so the body is read as the first of a list whose second element, the
    body's own hash, only comes through if nothing else follows."""
    pair = F.expr("try_parse_json(concat('[', body, ',', xxhash64(body), ']'))")
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64("body"), F.try_variant_get(pair, "$[0]", "variant"))


def _data():
    """The entries of the body's top-level ``data`` array."""
    return F.coalesce(F.try_variant_get(_parsed(), "$.data", "array<variant>"), _large_data())


def _large_data():
    """The ``data`` array of a reply that is too large for one variant, entry by entry."""
    whole = (F.octet_length("body") > LARGE_BODY) & F.col("body").rlike(r"\}\s*\z")
    return F.when(whole, F.from_json("body", "data array<variant>")["data"])


def _repeated_keys_allowed(replies: DataFrame) -> DataFrame:
    """Objects may repeat a key; the last one counts, as in other JSON readers. Spark takes
    this from the session when a query runs, so the setting has to stay."""
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return replies


def snapshot_entries(replies: DataFrame) -> DataFrame:
    """One row per entry of each reply's top-level ``data`` array, in order:
    resp_id, fetched_at, pos, name, and the first accepted ratio field (if any)."""
    parsed = _repeated_keys_allowed(replies).select("resp_id", "fetched_at", _data().alias("data"))
    exploded = parsed.select("resp_id", "fetched_at", F.posexplode("data").alias("pos", "e"))
    pick = None
    for name in reversed(RATIO_FIELDS):
        v = _field("e", name)
        pick = F.when(_taken(v), v) if pick is None else F.when(_taken(v), v).otherwise(pick)
    return exploded.select(
        "resp_id", "fetched_at", "pos", _entry_name("e").alias("name"), pick.alias("ratio_field"),
    )


def snapshot_ratio_extract(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Per usable reply and listed instrument it mentions: the ratio from the
    first matching entry that has an accepted ratio field ('nse_live'), or NULL
    and 'unavailable' when none has one or that value is unreadable."""
    entries = snapshot_entries(usable_responses(responses)).where(F.col("name").isNotNull())
    # Each entry's accepted field is read as a number before the reduction, so
    # the per-reply step is a hash aggregate over (double, int) buffers; an
    # unreadable value stays NULL and still ends the scan by its position.
    decided = F.when(F.col("ratio_field").isNotNull(), F.col("pos"))
    per_name = entries.groupBy("resp_id", "fetched_at", "name").agg(
        F.min_by(_ratio_value(F.col("ratio_field")), decided).alias("value"),
    )
    symbols = listings.select(F.col("symbol").alias("name"), "ticker")
    value = F.col("value")
    return per_name.join(symbols, "name").select(
        "resp_id", "fetched_at", "ticker",
        value.alias("pe_ratio"),
        F.when(value.isNotNull(), LIVE_SOURCE).otherwise(UNAVAILABLE).alias("pe_source"),
    )


def _newest(extracted: DataFrame, keys: list) -> DataFrame:
    best = F.max_by(F.struct("pe_ratio", "pe_source", "resp_id"), F.struct("fetched_at", "resp_id"))
    return extracted.groupBy(*keys).agg(best.alias("w"))


def live_ratio_snapshot(responses: DataFrame, listings: DataFrame, params: RunParams) -> DataFrame:
    """Each ticker's ratio from the newest reply fetched in the as_of month up to
    run_ts (latest fetched_at, then larger resp_id). An 'unavailable' winner is
    kept; older replies are not consulted."""
    start = utc_instant(params.month)
    cands = snapshot_ratio_extract(
        responses.where(F.col("fetched_at").between(start, utc_instant(params.run_ts))), listings)
    return _newest(cands, ["ticker"]).select(
        "ticker", F.lit(params.month).alias("date"),
        "w.pe_ratio", "w.pe_source", "w.resp_id",
    )


def monthly_live_ratios(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """The live series: per ticker and UTC month, the newest reply's ratio."""
    cands = snapshot_ratio_extract(responses, listings).withColumn("date", utc_month("fetched_at"))
    return _newest(cands, ["ticker", "date"]).select(
        "ticker", "date", "w.pe_ratio", "w.pe_source", "w.resp_id")


def classified(replies: DataFrame) -> DataFrame:
    """The replies with ``reason``, why each is not usable ('ok' for a usable one with a data
    array), and ``entries``, the length of that array."""
    parsed = _repeated_keys_allowed(replies).withColumn("_body", F.when(is_usable(), _parsed())).withColumn("_data", F.when(is_usable(), _data()))
    reason = (
        F.when(F.col("status") >= 400, "http_error")
        .when(~is_usable(), "not_json")
        .when(F.col("_data").isNotNull(), "ok")
        .when(F.col("_body").isNull(), "unparseable")
        .otherwise("no_data")
    )
    return parsed.withColumns({"reason": reason, "entries": F.size("_data")}).drop("_body", "_data")


def response_audit(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Every reply classified: usable, reason, entries, matched and valued."""
    per_reply = snapshot_ratio_extract(responses, listings).groupBy("resp_id").agg(
        F.count_distinct("ticker").alias("matched"),
        F.count_distinct(F.when(F.col("pe_source") == LIVE_SOURCE, F.col("ticker"))).alias("valued"),
    )
    zero = F.lit(0).cast("long")
    return (
        classified(responses).select("resp_id", "fetched_at", is_usable().alias("usable"), "reason", "entries")
        .join(per_reply, "resp_id", "left")
        .select("resp_id", "fetched_at", "usable", "reason", "entries",
                F.coalesce("matched", zero).alias("matched"), F.coalesce("valued", zero).alias("valued"))
    )


__all__ = [
    "LIVE_SOURCE", "UNAVAILABLE", "usable_responses", "snapshot_entries", "snapshot_ratio_extract",
    "live_ratio_snapshot", "monthly_live_ratios", "response_audit", "classified", "month_start",
]


def live_capture_rate(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listed ticker and UTC month in which usable replies mentioned it: how
    many usable replies were fetched that month, how many mentioned the ticker
    and how many of those gave it a value. Watches the service's coverage."""
    usable = usable_responses(responses).withColumn("date", utc_month("fetched_at"))
    per_month = usable.groupBy("date").agg(F.count(F.lit(1)).alias("replies"))
    rows = snapshot_ratio_extract(responses, listings).withColumn("date", utc_month("fetched_at"))
    per_ticker = rows.groupBy("ticker", "date").agg(
        F.count_distinct("resp_id").alias("mentioned"),
        F.count_distinct(F.when(F.col("pe_source") == LIVE_SOURCE, F.col("resp_id"))).alias("valued"),
    )
    return per_ticker.join(per_month, "date").select("ticker", "date", "replies", "mentioned", "valued")

def unmatched_names(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Names in usable replies that are no listed symbol: how often and when they occur, and the
    ticker probably meant, if exactly one symbol is the same without white space."""

    def bare(name: str):
        return F.regexp_replace(F.upper(name), r"\p{IsWhite_Space}+", "")

    # Entries of a reply lie in one task, so they are counted there before the shuffle.
    found = snapshot_entries(usable_responses(responses)).where("name IS NOT NULL") \
        .groupBy("name", "resp_id", "fetched_at").agg(F.count("*").alias("entries")) \
        .groupBy("name").agg(F.sum("entries").alias("entries"), F.count_distinct("resp_id").alias("replies"),
                             F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    meant = listings.groupBy(bare("symbol").alias("bare")).agg(F.count("*").alias("n"), F.first("ticker").alias("likely_ticker")).where("n = 1")
    return found.join(listings.select(F.col("symbol").alias("name")), "name", "left_anti") \
        .withColumn("bare", bare("name")).join(meant, "bare", "left") \
        .select("name", "entries", "replies", "first_seen", "last_seen", "likely_ticker")



# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the landed replies that states the same result.

USABLE_RESPONSES_SQL = r"""
SELECT * FROM responses
WHERE status < 400 AND (contains(content_type, 'json') OR contains(content_type, 'javascript'))
"""

_TAKEN = r"""(json_type(e -> '$.{k}') IS NOT NULL AND json_type(e -> '$.{k}') <> 'NULL'
      AND NOT (json_type(e -> '$.{k}') = 'VARCHAR' AND (e ->> '$.{k}') = '')
      AND NOT ((e -> '$.{k}')::VARCHAR IN ('[]', '{{}}'))
      AND NOT (json_type(e -> '$.{k}') = 'BOOLEAN' AND (e ->> '$.{k}') = 'false')
      AND NOT (json_type(e -> '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(e ->> '$.{k}' AS DOUBLE) = 0))"""

_EXTRACT = r"""
u AS (
  SELECT resp_id, fetched_at, json_extract(body, '$.data') AS data
  FROM responses
  WHERE status < 400 AND (contains(content_type, 'json') OR contains(content_type, 'javascript'))
    AND json_valid(body)
), ex AS (
  SELECT resp_id, fetched_at, pos, json_extract(data, pos) AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM u WHERE json_type(data) = 'ARRAY')
), named AS (
  SELECT resp_id, fetched_at, pos,
         upper(CASE WHEN json_type(e -> '$.indexSymbol') = 'VARCHAR' AND (e ->> '$.indexSymbol') <> '' THEN e ->> '$.indexSymbol'
                    WHEN json_type(e -> '$.index') = 'VARCHAR' AND (e ->> '$.index') <> '' THEN e ->> '$.index' END) AS name,
         CASE WHEN """ + _TAKEN.format(k="pe") + r""" THEN e -> '$.pe'
              WHEN """ + _TAKEN.format(k="trailingPE") + r""" THEN e -> '$.trailingPE'
              WHEN """ + _TAKEN.format(k="PE") + r""" THEN e -> '$.PE' END AS r
  FROM ex
), first_field AS (
  SELECT resp_id, fetched_at, name, arg_min(r, pos) FILTER (WHERE r IS NOT NULL) AS r
  FROM named WHERE name IS NOT NULL GROUP BY resp_id, fetched_at, name
), valued AS (
  SELECT resp_id, fetched_at, name,
         CASE json_type(r)
           WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(r ->> '$', '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                                    THEN TRY_CAST(trim(r ->> '$') AS DOUBLE) END
           WHEN 'BOOLEAN' THEN 1.0
           WHEN 'BIGINT' THEN CAST(r AS DOUBLE) WHEN 'UBIGINT' THEN CAST(r AS DOUBLE) WHEN 'DOUBLE' THEN CAST(r AS DOUBLE)
         END AS v
  FROM first_field
), extracted AS (
  SELECT x.resp_id, x.fetched_at, l.ticker, CASE WHEN isfinite(x.v) THEN x.v END AS pe_ratio,
         CASE WHEN isfinite(x.v) THEN 'nse_live' ELSE 'unavailable' END AS pe_source
  FROM valued x JOIN listings l ON l.symbol = x.name
)
"""

SNAPSHOT_RATIO_EXTRACT_SQL = "WITH" + _EXTRACT + "SELECT * FROM extracted"

LIVE_CTE = _EXTRACT + r""",
live AS (
  SELECT ticker, DATE '2026-06-01' AS date, pe_ratio, pe_source, resp_id FROM extracted
  WHERE fetched_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND fetched_at <= TIMESTAMPTZ '2026-06-20 06:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, resp_id DESC) = 1
)"""

LIVE_RATIO_SNAPSHOT_SQL = "WITH" + LIVE_CTE + "\nSELECT * FROM live"

MONTHLY_LIVE_RATIOS_SQL = "WITH" + _EXTRACT + r"""
SELECT ticker, CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS date, pe_ratio, pe_source, resp_id
FROM extracted
QUALIFY row_number() OVER (PARTITION BY ticker, date_trunc('month', timezone('UTC', fetched_at))
                           ORDER BY fetched_at DESC, resp_id DESC) = 1
"""

RESPONSE_AUDIT_SQL = "WITH" + _EXTRACT + r""",
per_reply AS (
  SELECT resp_id, count(DISTINCT ticker) AS matched,
         count(DISTINCT ticker) FILTER (WHERE pe_source = 'nse_live') AS valued
  FROM extracted GROUP BY resp_id
), classified AS (
  SELECT resp_id, fetched_at,
         coalesce(status < 400 AND (contains(content_type, 'json') OR contains(content_type, 'javascript')), false) AS usable,
         CASE WHEN status >= 400 THEN 'http_error'
              WHEN NOT coalesce(contains(content_type, 'json') OR contains(content_type, 'javascript'), false) THEN 'not_json'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
              WHEN coalesce(json_type(json_extract(body, '$.data')), '') <> 'ARRAY' THEN 'no_data'
              ELSE 'ok' END AS reason,
         body
  FROM responses
)
SELECT c.resp_id, c.fetched_at, c.usable, c.reason,
       CASE WHEN c.reason = 'ok' THEN CAST(json_array_length(json_extract(c.body, '$.data')) AS INTEGER) END AS entries,
       coalesce(p.matched, 0) AS matched, coalesce(p.valued, 0) AS valued
FROM classified c LEFT JOIN per_reply p ON p.resp_id = c.resp_id
"""

LIVE_CAPTURE_RATE_SQL = "WITH" + _EXTRACT + r""",
per_month AS (
  SELECT CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS date, count(*) AS replies
  FROM responses
  WHERE status < 400 AND (contains(content_type, 'json') OR contains(content_type, 'javascript'))
  GROUP BY 1
), per_ticker AS (
  SELECT ticker, CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS date,
         count(DISTINCT resp_id) AS mentioned, count(DISTINCT resp_id) FILTER (WHERE pe_source = 'nse_live') AS valued
  FROM extracted GROUP BY 1, 2
)
SELECT t.ticker, t.date, m.replies, t.mentioned, t.valued FROM per_ticker t JOIN per_month m ON m.date = t.date
"""

UNMATCHED_NAMES_SQL = "WITH" + _EXTRACT + r""",
found AS (
  SELECT name, count(*) AS entries, count(DISTINCT resp_id) AS replies, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
         regexp_replace(name, '[\s\x0B\x{85}\p{Z}]+', '', 'g') AS bare
  FROM named WHERE name IS NOT NULL AND name NOT IN (SELECT symbol FROM listings) GROUP BY name
), symbols AS (
  SELECT regexp_replace(upper(symbol), '[\s\x0B\x{85}\p{Z}]+', '', 'g') AS bare, min(ticker) AS ticker
  FROM listings GROUP BY 1 HAVING count(*) = 1
)
SELECT f.name, f.entries, f.replies, f.first_seen, f.last_seen, s.ticker AS likely_ticker
FROM found f LEFT JOIN symbols s ON s.bare = f.bare
"""
