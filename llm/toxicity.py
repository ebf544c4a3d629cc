"""Toxic passages by maximum-scoring segments.

Tokens are the overlapping runs of five bytes of a lower-cased text, so that inflected
and joined forms of a word share most of its tokens. A token's score is its log-odds
between toxic and clean documents under a Dirichlet prior, less a fixed cost; clean
text therefore drifts downwards and a toxic passage stands out as a segment with a high
sum. How high a sum must be follows from the extreme-value distribution of the best
segments of clean documents of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.words import LOWER, mix, pieces, text_buffer
from pemonth.session import materialize

TOKEN = 5
SLOTS = 1 << 18
#: Strength of the prior, in documents, and what each token costs.
PRIOR = 10.0
COST = 1.0
#: Chance that a clean document has a passage that counts as significant.
CHANCE = 0.01
#: Labelled documents that the model learns from.
SAMPLE = 20_000
THRESHOLD = 0.3


def token_slots(data: np.ndarray) -> np.ndarray:
    """The table slot of the token that begins at each byte."""
    n = max(len(data) - TOKEN + 1, 0)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(TOKEN):
        code |= LOWER[data[k : k + n]].astype(np.uint64) << np.uint64(8 * k)
    return (mix(code) & np.uint64(SLOTS - 1)).astype(np.int64)


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Scores of all slots from the numbers of documents that have them."""
    prior = PRIOR * (toxic + clean + 0.5) / (n_toxic + n_clean + 1)
    odds = [np.log((k + prior) / (n + PRIOR - k - prior)) for k, n in ((toxic, n_toxic), (clean, n_clean))]
    return (odds[0] - odds[1] - COST).astype(np.float32)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in one pass over the scores."""
    positive = np.flatnonzero(scores > 0)
    if not len(positive):
        return []
    total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    breaks = np.flatnonzero(np.diff(positive) > 1)
    starts, ends = positive[np.r_[0, breaks + 1]], positive[np.r_[breaks, len(positive) - 1]] + 1
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, the last before it with a lower start
    for start, end, low, high in zip(starts.tolist(), ends.tolist(), total[starts].tolist(), total[ends].tolist()):
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                found.append((start, end, low, high, k))
                break
            start, low = found[k][0], found[k][2]
            k, found = found[k][4], found[:k] if k < len(found) - 1 else found[:-1]
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass(frozen=True)
class Model:
    """Token scores; scale and offset of the extreme-value distribution; the logistic
    curve from a document's evidence to the probability that it is toxic."""

    scores: np.ndarray
    scale: float = 1.0
    offset: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def passages(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """A document's evidence and its significant passages (first byte, end, evidence).
        The evidence of a segment is minus the log of the number of segments as good
        that a clean text of this length has by chance."""
        scores = self.scores[token_slots(np.frombuffer(text, dtype=np.uint8))]
        if not len(scores):
            return 0.0, []
        total = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
        by_chance = np.log(len(scores)) + self.offset
        best = float((total - np.minimum.accumulate(total)).max()) / self.scale - by_chance
        needed = -np.log(CHANCE)
        if best < needed:
            return best, []
        found = [(a, b + TOKEN - 1, s / self.scale - by_chance) for a, b, s in segments(scores)]
        found = [x for x in found if x[2] >= needed]
        return max(best, sum(x[2] for x in found)), found

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * squeeze(evidence) + self.intercept, -30, 30)))


def squeeze(evidence: np.ndarray) -> np.ndarray:
    """Evidence on a scale that grows with the root, to both sides."""
    evidence = np.asarray(evidence, dtype=np.float64)
    return np.sign(evidence) * np.sqrt(np.abs(evidence))


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, told by id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Model:
    """Fit a model on up to `most` labelled documents, picked by a hash of their ids from
    those that are not held out. The table of scores has a fixed size.

    Half of the sample judges the other when the extreme-value distribution and the
    logistic curve are fitted, since a model is too sure of texts it has learned from."""
    spark = docs.sparkSession
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)  # bounded, so it may be broadcast
    half = (F.xxhash64(F.lit("half"), "doc_id") % 2 == 0).cast("int").alias("half")
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", (F.col("toxic") > 0).cast("int").alias("toxic"), half), "toxic-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = np.zeros((4, SLOTS), dtype=np.int32), np.zeros(4, dtype=np.int64)
        for batch in batches:
            groups = batch.column("toxic").to_numpy() + 2 * batch.column("half").to_numpy()
            for k, text in zip(groups, batch.column("text")):
                counts[k, np.unique(token_slots(np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)))] += 1
                documents[k] += 1
        for k in np.flatnonzero(documents).tolist():
            yield pa.RecordBatch.from_pydict({"part": pa.array([k], pa.int32()), "n": pa.array([documents[k]]), "counts": [counts[k].tobytes()]})

    counts, documents = np.zeros((4, SLOTS)), np.zeros(4, dtype=np.int64)
    tasks = sample.coalesce(spark.sparkContext.defaultParallelism)
    for row in tasks.mapInArrow(count, "part int, n long, counts binary").toLocalIterator():
        counts[row.part] += np.frombuffer(row.counts, dtype=np.int32)
        documents[row.part] += row.n
    parts = [Model(log_odds(counts[2 * k + 1], counts[2 * k], documents[2 * k + 1], documents[2 * k])) for k in (0, 1)]
    shared = spark.sparkContext.broadcast(parts)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            best, size = [], []
            for k, text in zip(batch.column("half").to_pylist(), batch.column("text")):
                slots = token_slots(np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8))
                total = np.concatenate([[0.0], np.cumsum(models[1 - k].scores[slots], dtype=np.float64)])
                best.append(float((total - np.minimum.accumulate(total)).max()))
                size.append(len(slots))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("half"), pa.array(best), pa.array(size, pa.int64())], names=["toxic", "half", "best", "size"])

    judged = sample.mapInArrow(judge, "toxic int, half int, best double, size long").toPandas()
    scale, offset = extreme_values(judged[(judged.toxic == 0) & (judged["size"] > 0)])
    whole = log_odds(counts[1] + counts[3], counts[0] + counts[2], documents[1] + documents[3], documents[0] + documents[2])
    evidence = np.where(judged["size"] > 0, judged.best / scale - np.log(judged["size"].clip(lower=1)) - offset, 0.0)
    slope, intercept = logistic(squeeze(evidence), judged.toxic.to_numpy())
    return Model(whole, scale, offset, slope, intercept)


def extreme_values(clean: pd.DataFrame) -> tuple[float, float]:
    """Scale and offset of a Gumbel distribution whose place moves with the log of the
    length, from the quartiles of clean documents' best segments; the few that a label
    missed do not move quartiles."""
    if len(clean) < 8:
        return 1.0, 0.0
    best, length = clean.best.to_numpy(), np.log(clean["size"].to_numpy())
    scale = 1.0
    for _ in range(50):
        low, high = np.quantile(best - scale * length, [0.25, 0.75])
        scale = 0.5 * scale + 0.5 * max((high - low) / 1.5725, 0.05)
    return float(scale), float(np.median(best / scale - length) + np.log(np.log(2)))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression with a slight pull to zero."""
    if not len(x):
        return 1.0, -3.0
    design, at = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * at
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        at += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(max(at[0], 0.0)), float(at[1])


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_passages`, the significant passages of the whole
    text as byte ranges with their evidence. Columns of those names are replaced. A null or
    very short text has no passage and the probability of a text without evidence."""
    docs = docs.drop("toxicity", "toxic_passages")
    kind = "array<struct<start:long,end:long,evidence:double>>"
    schema = docs.withColumns({"toxicity": F.lit(0.0), "toxic_passages": F.array().cast(kind)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passages = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for part in pieces(batch, text):
                data, offsets = text_buffer(part.column(text))
                judged = [fitted.passages(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                chance = fitted.probability(np.array([x for x, _ in judged]))
                found = pa.array([[{"start": a, "end": b, "evidence": s} for a, b, s in y] for _, y in judged], passages)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(chance, pa.float64()), found], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose toxicity lies below the threshold, unchanged."""
    columns = docs.columns
    return score(docs, learn(docs, labels)).where(F.col("toxicity") < threshold).select(*columns)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, with the decision at the usual threshold and how many
    passages carry it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score(docs, learn(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )
