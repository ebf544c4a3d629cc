"""Byte-level BPE encoding and decoding with the ranks of a local file.

Token ids are kept packed: one binary value per document, four little-endian bytes
per id, the layout that training jobs map straight into memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from llm.words import pieces

#: How a text is split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters encoded in one call. Longer texts are cut where the result cannot change.
STRETCH = 1 << 18
#: White space to Python, but not to the split pattern.
_SIGNS = "\x1c\x1d\x1e\x1f"
_IDS = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
_DECODED = StructField("decoded", BinaryType())
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_ranks(path: str) -> bytes:
    """The rank file's content, read by the driver; a vocabulary is a few MB."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=merges, special_tokens={})


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a text before white space that follows something else. No match of the
    split pattern runs over such a place or looks beyond it, so the parts' ids,
    joined, are those of the whole text. A text without such a place stays whole."""
    at = 0
    while len(text) - at > size:
        cut = at + size
        while cut < len(text) and not (text[cut].isspace() and text[cut] not in _SIGNS and not text[cut - 1].isspace()):
            cut += 1
        yield text[at:cut]
        at = cut
    if at < len(text):
        yield text[at:]


def _with(schema: StructType, *fields: StructField) -> StructType:
    new = {f.name.lower() for f in fields}
    return StructType([f for f in schema.fields if f.name.lower() not in new] + list(fields))


def encode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add `token_ids` (packed) and `n_tokens` for every whole text, without special
    tokens. A null or empty text has no tokens. Columns of those names are replaced;
    all others pass through, and each row is encoded by itself."""
    packed = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = _with(docs.schema, *_IDS)
    return docs.mapInArrow(_encoder(packed, schema.fieldNames(), text), schema)


def _encoder(packed, names: list[str], text: str) -> Step:
    kept = names[:-2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one = encoding(packed.value).encode_to_numpy
        for batch in (part for batch in batches for part in pieces(batch, text)):
            ids = [
                b"".join(encode_one(part, disallowed_special=()).astype("<u4").tobytes() for part in stretches(value.as_py() or ""))
                for value in batch.column(text)
            ]
            columns = [batch.column(name) for name in kept]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary()), counts], names=names)

    return run


def decode(docs: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Add `decoded`, the raw bytes that packed ids stand for. They are not read as
    UTF-8, since a token may end inside a character. Null ids give no bytes."""
    packed = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = _with(docs.schema, _DECODED)
    return docs.mapInArrow(_decoder(packed, schema.fieldNames(), ids), schema)


def _decoder(packed, names: list[str], ids: str) -> Step:
    kept = names[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = encoding(packed.value).decode_bytes
        for batch in (part for batch in batches for part in pieces(batch, ids)):
            texts = []
            for value in batch.column(ids):
                tokens = np.frombuffer(value.as_py() or b"", dtype="<u4")
                texts.append(b"".join(decode_one(tokens[at : at + STRETCH].tolist()) for at in range(0, len(tokens), STRETCH)))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(texts, pa.binary())], names=names)

    return run


def encode_and_decode(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """`encode`, then `decode`, in one reading of the texts. As two steps they would run two
    Python workers in each task, and send all texts to both."""
    packed = docs.sparkSession.sparkContext.broadcast(ranks)
    encoded = _with(docs.schema, *_IDS)
    schema = _with(encoded, _DECODED)
    encoder, decoder = _encoder(packed, encoded.fieldNames(), text), _decoder(packed, schema.fieldNames(), "token_ids")
    return docs.mapInArrow(lambda batches: decoder(encoder(batches)), schema)


def token_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and report token counts with
    digests of the ids and of the decoded bytes, to prove a round trip."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
