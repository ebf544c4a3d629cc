"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text. Each filter keeps
its strongest response in a window, and a softmax layer turns these into languages. The
network is trained in numpy on labelled texts; a document's language is the mean over
the windows of its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.words import pieces, text_buffer

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Snippets learned from for each language, and for all together where languages are many;
#: a language always has FEWEST, or all that there are.
SAMPLE, TOGETHER, FEWEST = 1000, 200_000, 20
UNKNOWN = "und"

#: Letters in lower case, bytes beyond ASCII as they are, all else as one blank.
_CODE = np.full(256, 32, dtype=np.uint8)
_CODE[97:123] = _CODE[65:91] = np.arange(97, 123)
_CODE[128:] = np.arange(128, 256)
_EDGE = max(WIDTHS) - 1


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into rows of WINDOW bytes (and a few of the next), with each row's
    text. Blanks fill what lies beyond a text's end; an empty text has no row."""
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(size)), count)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = (offsets[owner] + start)[:, None] + np.arange(WINDOW + _EDGE)
    inside = at < offsets[owner + 1][:, None]
    out = np.full(at.shape, 32, dtype=np.uint8)
    out[inside] = _CODE[data[at[inside]]]
    return out, owner


@dataclass
class Network:
    """For each filter width, weights by place in the filter, byte and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pairs(self) -> list[list[np.ndarray]]:
        """The filters as tables for two bytes at a time: half the look-ups."""
        out = []
        for w in self.filters:
            tables = [(w[k][:, None, :] + w[k + 1][None, :, :]).reshape(-1, FILTERS) for k in range(0, len(w) - 1, 2)]
            out.append(tables + ([w[-1]] if len(w) % 2 else []))
        return out

    def features(self, rows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        rows = np.ascontiguousarray(rows.T).astype(np.intp)  # places first: the maximum then runs over whole rows
        codes = rows[:-1] * 256 + rows[1:]
        out = []
        for tables in pairs:
            total = tables[0].take(codes[:WINDOW], axis=0)
            for k, table in enumerate(tables[1:], 1):
                total += table.take((codes if len(table) > 256 else rows)[2 * k : 2 * k + WINDOW], axis=0)
            out.append(total.max(axis=0))
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        x = features @ self.weights + self.offset
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return x / x.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by Adam. Max pooling passes an error to one place per filter and
    window, so only the bytes there are touched."""
    random = np.random.default_rng(seed)
    n, total = len(languages), FILTERS * len(WIDTHS)
    net = Network(
        languages,
        [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(total, np.float32),
        random.normal(0, 0.1, (total, n)).astype(np.float32),
        np.zeros(n, np.float32),
    )
    values = [*net.filters, net.bias, net.weights, net.offset]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs if n > 1 else 0):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            x, y = rows[order[at : at + batch]], labels[order[at : at + batch]]
            places, best = [], []
            for w in net.filters:
                response = sum(w[k][x[:, k : k + WINDOW]] for k in range(len(w)))
                place = response.argmax(axis=1)
                places.append(place)
                best.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
            raw = np.concatenate(best, axis=1) + net.bias
            hidden = np.maximum(raw, 0)
            error = net.probabilities(hidden)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.weights.T) * (raw > 0)
            slopes = []
            for i, (w, place) in enumerate(zip(net.filters, places)):
                slope, own = np.zeros_like(w), back[:, i * FILTERS : (i + 1) * FILTERS]
                for k in range(len(w)):
                    np.add.at(slope[k], (np.take_along_axis(x, place + k, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for v, g, m, s in zip(values, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def snippets(docs: DataFrame, per_language: int = SAMPLE) -> DataFrame:
    """(lang, text): of each language about `per_language` different snippets of four windows
    each, picked by their hash, from labelled texts that are not held out. A text's own hash
    tells where in it the snippet begins. Copies count once."""
    known = docs.where("lang is not null and text is not null").where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 4 * WINDOW, F.lit(0)) + 1).cast("int") + 1
    known = known.select("lang", F.substr("text", start, F.lit(4 * WINDOW)).alias("text")).withColumn("hash", F.xxhash64("text"))
    counts = known.select("lang", "hash").distinct().groupBy("lang").count().collect()
    per_language = min(per_language, max(TOGETHER // max(len(counts), 1), FEWEST))
    counts = docs.sparkSession.createDataFrame(counts, "lang string, count long")
    share = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    return known.join(F.broadcast(counts), "lang").where(share * F.col("count") < per_language).select("lang", "text").distinct()


def learn(docs: DataFrame, per_language: int = SAMPLE) -> Network:
    """Train on snippets of every language. They are all that reaches the driver."""
    sample = snippets(docs, per_language).toPandas().sort_values(["lang", "text"])
    languages = sorted(set(sample.lang))
    if not languages:
        return train(np.full((1, WINDOW + _EDGE), 32, np.uint8), np.zeros(1, np.int64), [UNKNOWN])
    rows, owner = windows(*text_buffer(pa.array(sample.text, pa.string())))
    return train(rows, np.searchsorted(languages, sample.lang)[owner], languages)


def identify(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the mean probability of that language over the windows
    of the whole text; columns of those names are replaced. A null text or one without a
    letter is `und` with score 0. Ties go to the language first in the alphabet."""
    docs = docs.drop("lang_pred", "score", "_letters").withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = docs.drop("_letters").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        pairs = net.pairs()
        names = np.array(net.languages, dtype=object)
        for batch in batches:
            for part in pieces(batch, text, 1 << 20):
                data, offsets = text_buffer(part.column(text))
                total, count = np.zeros((part.num_rows, len(names))), np.maximum(-(-np.diff(offsets) // WINDOW), 1)
                rows, owner = windows(data, offsets)
                for k in range(0, len(rows), 64):
                    np.add.at(total, owner[k : k + 64], net.probabilities(net.features(rows[k : k + 64], pairs)))
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                best = total.argmax(axis=1)
                chance = np.where(letters, total[np.arange(len(best)), best] / count, 0.0)
                language = np.where(letters, names[best], UNKNOWN)
                kept = [part.column(n) for n in schema.fieldNames()[:-2]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(language, pa.string()), pa.array(np.clip(chance, 0, 1))], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language as its text tells it, learned from the labelled rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")
