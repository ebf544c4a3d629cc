"""Phrase mining against a count of all word sequences, on texts made up for the test."""

import random
import re
from collections import Counter

from llm import phrases


def expected(rows, least, most):
    total, found = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                found.setdefault(lang, Counter()).update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        best = []
        for p, a in chosen.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_of_mixed_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "EVERY", 3)
    monkeypatch.setattr(phrases, "FARTHEST", 7)
    pick = random.Random(5)
    words = ["the", "Red", "fox", "über", "ÜBER", "a", "b", "c-d", "ran", "\x1c", "日本"]
    rows = []
    for k in range(300):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n", "\x0b"]) for _ in range(pick.randint(0, 60)))
        rows.append((pick.choice(["en", "de", None]), text + " the red fox ran home tonight" * (k % 3 == 0)))
    rows += [("en", None), ("en", ""), (None, " \t. ,"), ("en", "again " * 5000), ("xx", "rare words"), ("yy", None)] + [("de", "one copy of a line")] * 50
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], "lang string, text string, chunk string, n int, phrase string").repartition(3)
    found = phrases.best_phrases(docs, 40, 12)
    assert found.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string")] + [(c, "bigint") for c in ("a", "l", "r", "n", "score")]
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 40)
    assert phrases.best_phrases(docs.limit(0)).count() == 0


def test_scores_of_very_frequent_phrases_are_exact(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3 * 10**14 + 1), ("en", "a", 1, 10**15 + 7), ("en", "b", 1, 10**15 + 9)], "lang string, phrase string, size int, a long")
    totals = spark.createDataFrame([("en", 10**16 + 3)], "lang string, n long")
    assert phrases.scored(counts, totals).first().score == 1000 * (3 * 10**14 + 1) * (10**16 + 3) // ((10**15 + 7) * (10**15 + 9))
