"""Each operator against a plain Python version, on small texts made up for the test:
nulls, empty and long texts, repeated rows, ties and columns with clashing names."""

import os
import random
import re
from collections import defaultdict

import pytest
import tiktoken
import xxhash

from llm import decontaminate, language, lines, quotes, simhash, substrings, syncmers, tokens, toxicity, urls

CLASHING = "doc_id long, text string, n_words long, items string, doc string, tie int, toxicity string, lang_pred int, bucket int"


def made_up(seed=3):
    """Random words, whole copies, near copies, a shared passage and odd rows."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 5)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, texts = line(30), []
    for k in range(40):
        texts.append("\n".join(line(pick.randint(1, 25)) for _ in range(pick.randint(1, 5))))
        if k % 4 == 0:
            texts[-1] += "\n" + shared
        if k % 5 == 0:
            texts.append(texts[-1])
            texts.append(texts[-1].replace(" a", " b", 1) + " End")
    texts += [None, "", "  \n", "one", "ONE", "a b c d e", "a " * 400, line(20_000), None, "", "tail"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, t, 7, "x", "y", 1, "z", 2, 3) for k, t in rows], CLASHING).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert substrings.remove_repeats(none).count() == 0
    assert lines.remove_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontaminate.mark_benchmark(docs, spark.createDataFrame([], "item_id long, text string")).where("size(items) > 0").count() == 0
    assert toxicity.score(docs, toxicity.learn(docs, labels)).count() == docs.count()
    assert syncmers.edited_texts(none).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_tokens_are_those_of_the_whole_text(docs, rows, monkeypatch):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    whole = tokens.encoding(ranks)
    assert isinstance(whole, tiktoken.Encoding)
    for text in ("it's  \n\n a\u00a0b 12!! ", "x" * 50 + "  y", " \x1c a\u2003 b", "ab!!\x1c\x1c!! c"):
        assert sum((whole.encode_ordinary(part) for part in tokens.stretches(text, 3)), []) == whole.encode_ordinary(text)
    found = tokens.decode(tokens.encode(docs, ranks), ranks).collect()
    texts = dict(rows)
    assert all(bytes(r.decoded).decode() == (texts[r.doc_id] or "") for r in found)
    assert all(r.n_tokens == len(whole.encode_ordinary(texts[r.doc_id] or "")) for r in found)


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[k] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = substrings.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert any(n for _, n, _ in expected.values())


def test_rows_equal_in_id_and_text_are_one_document(spark):
    text = " ".join(map(str, range(30)))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(twice).collect()) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    kept = lines.remove_repeated_lines(twice).collect()
    assert sorted((r.doc_id or 0, list(r.removed_lines)) for r in kept) == [(0, []), (1, []), (1, []), (2, [0])]


def test_repeated_lines(docs, rows):
    before, expected = [], {}
    for k, text in rows:
        gone = []
        for n, line in enumerate((text or "").split("\n")):
            words = set(plain_words(line))
            if words:
                if any(len(words & other) >= 0.8 * len(words | other) for other in before):
                    gone.append(n)
                before.append(words)
        kept = "\n".join(x for n, x in enumerate((text or "").split("\n")) if n not in gone)
        expected[k] = (gone, text if text is None else kept)
    found = {r.doc_id: (list(r.removed_lines), r.text) for r in lines.remove_repeated_lines(docs).collect()}
    assert found == expected
    assert lines.drop_repeated_lines(docs).columns == docs.columns


def test_short_lines_repeat_too(spark):
    texts = ["All rights reserved.\nMenu\n--", "Menu\none two three four five\nall rights RESERVED", "--\none two three four\none two three\nMenu bar"]
    kept = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, list(r.removed_lines)) for r in kept) == [(0, []), (1, [0, 2]), (2, [1])]


def test_lines_whose_closest_candidate_is_not_alike(spark):
    """Some of the many swapped words look like the word they replace; the longer line counts."""
    swaps = [f"swap{k}" for k in range(256)]
    texts = [f"rare{k} b c d e y\nrare{k} b c d {swap}\nrare{k} b c d e" for k, swap in enumerate(swaps)]
    common = [" ".join([*swaps, f"filler{k}"]) for k in range(8)]
    kept = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts + common)), "doc_id long, text string")).collect()
    assert {r.doc_id: list(r.removed_lines) for r in kept if r.doc_id < 256} == {k: [2] for k in range(256)}


def test_near_duplicates(docs, rows):
    prints = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], group[k]) for k, _ in rows}
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(group)


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[0][1]), (2, "A b, C d e"), (10, None), (11, "..."), (3, rows[0][1])]
    runs = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for at in range(max(len(words) - 10, 0) + 1 if words else 0):
            runs[tuple(words[at : at + 10])].add(str(item))
    expected = {}
    for k, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for run, ids in runs.items():
            for at in range(len(words) - len(run) + 1):
                if tuple(words[at : at + len(run)]) == run:
                    hit |= set(range(at, at + len(run)))
                    found |= ids
        expected[k] = (len(words), sorted(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (500_000, 3):  # at once, and in blocks
        marked = decontaminate.mark_benchmark(docs, table, block_runs=block).collect()
        assert {r.doc_id: (r.n_words, list(r.hit_words), list(r["items"])) for r in marked} == expected
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_benchmark(docs, table).collect()}
    assert set(cleaned) == {k for k, (n, hit, _) in expected.items() if not hit or len(hit) < n}
    assert all(cleaned[k] == text for k, text in rows if not expected[k][1])


def test_maximal_segments_match_their_definition():
    import numpy as np

    def split(scores, shift=0):  # the best segment, then the same on either side
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, a, b = best
        return [*split(scores[:a], shift), (a + shift, b + shift, total), *split(scores[b:], shift + b)]

    pick = random.Random(5)
    for _ in range(200):
        scores = [pick.randint(-40, 30) + pick.random() for _ in range(pick.randint(0, 12))]
        found = toxicity.segments(np.array(scores))
        assert [x[:2] for x in found] == [x[:2] for x in split(scores)]


def test_toxicity_and_language_on_held_out_texts(spark):
    pick = random.Random(9)
    made = []
    for k in range(600):
        letters = "aeiklmn" if k % 3 else "oprstuvy"
        words = ["".join(pick.choice(letters) for _ in range(5)) for _ in range(40)]
        toxic = int(k % 4 == 0)
        made.append((k, " ".join(words + ["gruzzle", "gruzzlish"] * toxic), "one" if k % 3 else "two", toxic))
    table = spark.createDataFrame([*made, (600, None, None, None), (601, "12 !", None, None)], "doc_id long, text string, lang string, toxic int")
    scored = toxicity.score(table, toxicity.learn(table, table)).where(toxicity.held_out() & (toxicity.F.col("doc_id") < 600)).collect()
    assert sum((r.toxicity >= toxicity.THRESHOLD) == r.toxic for r in scored) >= 0.95 * len(scored)
    named = {r.doc_id: (r.lang_pred, r.lang, r.score) for r in language.identify(table, language.learn(table)).collect()}
    assert named[600][0] == named[601][0] == language.UNKNOWN
    assert sum(a == b for a, b, _ in named.values()) >= 0.95 * 600


def test_fingerprints_of_edited_and_equal_texts(docs, rows):
    texts = {r.doc_id: r for r in syncmers.edited_texts(docs).collect()}
    for k, text in rows:
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        n = len(text) // 4
        assert texts[k].edited == text[: len(text) - n] + after[:n]
        assert texts[k].n_chars == len(text)
        assert texts[k].next_prints == texts[(k + 1) % len(rows)].prints


def test_likeness_counts_all_of_long_texts_in_their_order(spark):
    words = [f"w{k}" for k in range(4000)]
    half, other = words[:2000], [f"x{k}" for k in range(2000)]
    texts = {
        "same": (words, 1, 1),
        "one word": ([*half, "new", *words[2001:]], 0.99, 0.9999),
        "first word": (["new", *words[1:]], 0.99, 0.9999),
        "order": (words[2000:] + half, 0.99, 0.9999),
        "half": (other + half, 0.45, 0.55),
        "twice": (words + words, 0.66, 0.67),
        "none": (other, 0, 0),
    }
    pairs = spark.createDataFrame([(k, " ".join(words), " ".join(t)) for k, (t, _, _) in texts.items()], "name string, one string, other string")
    prints = pairs.select("name", syncmers.fingerprint("one").alias("one"), syncmers.fingerprint("other").alias("other"))
    for row in prints.select("name", syncmers.likeness(prints.one, prints.other).alias("likeness")).collect():
        _, least, most = texts[row.name]
        assert least <= row.likeness <= most, row


def test_urls(spark):
    made = {
        "HTTP://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "x://b.org/fr/?q": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://net": ("net", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(made)], "page_id long, url string, host string")
    for row in urls.judge_urls(pages).collect():
        host, path, rule, verdict = made[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_conversations_from_quotations(spark):
    # Mail made up for the test.
    mail = [
        (1, "Shall we meet?\nAt noon?"),
        (2, "> Shall we  meet?\n> At noon?\nYes."),
        (5, ">> Shall we meet?\n>> At noon?\n> Yes.\nGood."),
        (6, "> At noon?\nRather at one."),
        (7, "Unrelated."),
        (8, None),
    ]
    found = quotes.conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.parent_id) for r in found] == [
        (1, 0, 1, None), (1, 1, 2, 1), (1, 1, 6, 1), (1, 2, 5, 2), (7, 0, 7, None), (8, 0, 8, None),
    ]
    assert [r.text for r in found][1:4] == ["Yes.", "Rather at one.", "Good."]


def test_conversations_that_open_with_the_same_words(spark):
    # Mail made up for the test.
    mail = [(10 * k + n, text) for k in range(1, 400) for n, text in enumerate(["Hello.", "> Hello.\nHow can I help?", ">> Hello.\n> How can I help?\nNot at all."])]
    found = quotes.link_replies(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {k: k - 1 if k % 10 else None for k, _ in mail}


def test_replies_to_missing_and_empty_messages(spark):
    # Mail made up for the test.
    mail = [
        (1, "Who has the key?"),
        (3, ">> Who has the key?\n> A message that is gone.\nI do."),
        (4, ">>> Who has the key?\n>> Gone as well.\n> Gone, too.\nNot me."),
        (5, "> Who has the key?\n"),
        (6, ">> Who has the key?\n> \nYou sent nothing."),
    ]
    found = quotes.link_replies(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 3: 1, 4: 1, 5: 1, 6: 5}


def test_every_language_is_learned_and_copies_count_once(spark):
    made = [(k, f"l{k % 250:03}", f"word{k % 250} text{k}") for k in range(2500)] + [(k, "l000", "a copy") for k in range(3000, 6000)]
    docs = spark.createDataFrame(made, "doc_id long, lang string, text string")
    assert language.learn(docs, 5).languages == [f"l{k:03}" for k in range(250)]
    found = [tuple(r) for r in language.snippets(docs).collect()]
    assert len(found) == len(set(found)) and found.count(("l000", "a copy")) == 1


def test_urls_that_differ_in_their_query_alone(spark):
    made = ["http://a.example.net/en/1?view=page", "http://a.example.net/de/1?track=zzz", "http://c.info/x?view=page", "http://c.info/x?track=zzz", "http://c.info/x#zzz"]
    pages = spark.createDataFrame(list(enumerate(made)), "page_id long, url string")
    scores = {r.page_id: r.score for r in urls.judge_urls(pages).collect()}
    assert len({scores[k] for k in (2, 3, 4)}) == 3
    assert scores[2] > scores[3]


def test_very_long_urls(spark):
    long = "http://c.info/" + "abcde/" * 20_000
    pages = spark.createDataFrame([(1, "http://a.example.net/en/abc"), (2, "http://a.net/zzz"), (3, long), (4, long + "?x")], "page_id long, url string")
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert found[3].verdict == "allow" and abs(found[3].score - found[4].score) < 0.01
    assert len(found[3].path) == 120_001


def test_lines_beside_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 7, "x"), (2, "new\na b c d e", 8, "y")], "doc_id long, text string, _doc int, _TIE string")
    found = lines.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "removed_lines"]
    assert sorted(map(tuple, found.collect())) == [(1, "a b c d e", 7, "x", 1, []), (2, "new", 8, "y", 2, [1])]
