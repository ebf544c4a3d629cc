"""The report of near-duplicates, against fingerprints taken bit by bit. Texts are made up for the test."""

import xxhash

from llm import simhash


def fingerprint(text: str | None) -> str:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_report_of_near_duplicates(spark, tmp_path):
    texts = ["One two  three four", "one two three\tfour", None, "", "É a", "é a", "a b c d e a b c", "lonely"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = simhash.near_duplicate_components(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")]
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in found.collect()}
    assert rows == {k: (fingerprint(t), [0, 0, 2, 2, 4, 5, 6, 7][k]) for k, t in enumerate(texts)}
