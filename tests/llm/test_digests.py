"""The document reports with their digests and types, against plain Python, on texts made up
for the test."""

import hashlib
import os
import re
import struct

import pytest

from llm import substrings, syncmers, tokens
from tests.llm.test_operators import made_up


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return dict(made_up(11))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(k, t, "en", "src", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_token_digests(spark, root, texts):
    encoding = tokens.encoding(tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)))
    found = tokens.token_digests(spark, root)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    for r in found.collect():
        ids = encoding.encode_ordinary(texts[r.doc_id] or "")
        assert tuple(r)[1:4] == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(texts[r.doc_id] or ""))


def test_digests_of_what_is_kept(spark, root, texts):
    seen, expected = set(), {}
    for k, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            gone.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        expected[k] = (len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone)))
    found = substrings.repeated_passages(spark, root)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    assert {r.doc_id: tuple(r)[1:4] for r in found.collect()} == expected


def test_fingerprints_as_text(spark, root, texts):
    found = syncmers.fingerprint_stability(spark, root)
    assert found.dtypes[:7] == [("doc_id", "bigint"), ("n_chars", "bigint"), ("edited_sha256", "string"), ("fingerprint", "string"),
                                ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double")]
    rows = {r.doc_id: r for r in found.collect()}
    prints = {}
    for k, text in texts.items():
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        n = len(text) // 4
        assert (rows[k].n_chars, rows[k].edited_sha256) == (len(text), sha(text[:len(text) - n] + after[:n]))
        assert prints.setdefault(text, rows[k].fingerprint) == rows[k].fingerprint
        assert 0 <= rows[k].near_edited <= 1 and 0 <= rows[k].near_next <= 1
