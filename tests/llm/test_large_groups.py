"""Groups that no longer fit one piece of work give what plain comparisons give. All texts and
fingerprints are made up for the tests."""

import random

from llm import lines, simhash, substrings


def test_links_between_chunks_of_a_tile(spark, monkeypatch):
    draw = random.Random(5)
    prints = set()
    for _ in range(40):
        # Swapping a set bit for a clear one of the same quarter keeps a fingerprint in its tile.
        at = [0x00FF00FF00FF00FF, draw.getrandbits(63)][draw.random() < 0.3]
        for _ in range(draw.randint(1, 6)):
            prints.add(at)
            at ^= 1 << draw.randint(0, 7) | (1 << draw.randint(8, 15)) * draw.randint(0, 1)
    prints = sorted(prints)
    root = list(range(len(prints)))
    for i, x in enumerate(prints):
        for j, y in enumerate(prints[:i]):
            if (x ^ y).bit_count() <= 3:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    monkeypatch.setattr(simhash, "CHUNK", 4)
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    found = {i: i for i in range(len(prints))} | {r.node: r.component for r in simhash.components(simhash.close_pairs(rows)).collect()}
    assert [found[i] for i in range(len(prints))] == root
    assert 1 < len(set(root)) < len(prints)


def removed_words(texts: list[str], size: int) -> list[int]:
    seen, removed = set(), []
    for text in texts:
        words = text.split()
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        removed.append(len(gone))
    return removed


def test_passages_with_copies_in_all_batches(spark):
    draw = random.Random(7)
    words = [f"w{k}" for k in range(50)]
    shared = [" ".join(draw.choices(words, k=30)) for _ in range(3)]
    texts = [" ".join([*draw.choices(words, k=draw.randint(0, 25)), draw.choice(shared), *draw.choices(words, k=draw.randint(0, 25))]) for _ in range(300)]
    texts += [" ".join(["same"] * 90), shared[0] + " " + shared[0], shared[1][5:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs).collect()}
    assert [found[k] for k in range(len(texts))] == removed_words(texts, 20)


def test_lines_of_many_sizes_that_share_their_words(spark):
    draw = random.Random(9)
    words = [f"w{k}" for k in range(90)]
    bases = [draw.sample(words, draw.randint(4, 40)) for _ in range(60)]
    texts, before, expected = [], [], []
    for _ in range(700):
        line = list(draw.choice(bases))
        for _ in range(draw.randint(0, len(line) // 4)):
            line[draw.randrange(len(line))] = draw.choice(words)
        line = set(line + draw.sample(words, draw.randint(0, 3)))
        texts.append(" ".join(sorted(line)))
        expected.append([0] if any(len(line & x) >= 0.8 * len(line | x) for x in before) else [])
        before.append(line)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: list(r.removed_lines) for r in lines.remove_repeated_lines(docs).collect()}
    assert [found[k] for k in range(len(texts))] == expected
    assert 100 < sum(map(len, expected)) < 600
