"""Hash trees against plain Python, on rows made up for the test."""

import hashlib
import zlib

import pytest

from llm import merkle


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings as (left, right) from the bottom up."""
    paths, level, own = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, at in enumerate(own):
            other = at ^ 1
            sibling = level[other] if other < len(level) else ""
            paths[k].append((sibling, "") if other < at else ("", sibling))
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        own = [at // 2 for at in own]
    return level[0], paths


def leaf(doc_id, source, lang, n_chars, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


@pytest.mark.parametrize("height", [1, 2, 8])
def test_proofs_of_all_rows(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "BLOCK", 2**height)
    sizes = {None: 5, "de": 1, "en": 37, "fr": 16, "é": 9, "z": 2}
    rows, k = [], 0
    for n in range(37):
        for lang, size in sizes.items():
            if n < size:
                rows.append((k * 3 - 40, None if k % 4 == 0 else "src", lang, None if k % 5 == 0 else k, None if k % 11 == 0 else f"té {k % 6}"))
                k += 1
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in merkle.document_proofs(spark, str(tmp_path)).collect()}
    groups = [sorted(r for r in rows if r[2] == lang) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))]
    trees = [tree([leaf(*r) for r in group]) for group in groups]
    root, tops = tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            r, (doc_id, source, lang, n_chars, text) = found[row[0]], row
            assert (r.leaf, r.subroot, r.root) == (leaf(*row), subroot, root)
            assert r.proof_sha256 == h(*(a + b for a, b in path + top))
            tampered = zlib.crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
            folded = leaf(doc_id, source, lang, n_chars + tampered, text) if tampered else r.leaf
            for left, right in path + top:
                folded = h(left, folded, right)
            assert r.folded_root == folded and r.verified == (folded == root) == (not tampered)


def test_equal_keys_and_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", h("x"), 0), (1, "a", h("x"), 1), (None, "a", h("y"), 2)], "id long, name string, hash string, tree int")
    found = merkle.manifest(leaves.drop("tree"), "id", "name").collect()
    assert {r.root for r in found} == {tree([h("y"), h("x"), h("x")])[0]} and len(found) == 3
    assert merkle.manifest(leaves.drop("tree").limit(0), "id", "name").count() == 0
