"""A task that runs two Python steps holds two Python workers at once, each with its own
memory. Steps on whole texts therefore run one to a task. All texts are made up for the tests."""

import base64

import corpus_pipeline
from llm import decontaminate


def python_steps(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("MapInArrow")


def test_benchmark_passages_are_found_and_cut_in_one_step(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before. {passage}! After."), (2, passage), (3, None), (4, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    cut = decontaminate.remove_benchmark(docs, items)
    assert python_steps(cut) == 1 and cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before. ! After.", 3: None, 4: "nothing"}


def test_tokens_are_made_and_proved_in_one_step(spark, tmp_path, monkeypatch):
    ranks = b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256))
    (tmp_path / corpus_pipeline.tokens.RANK_FILE).write_bytes(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    encoded = corpus_pipeline.tokenized(spark, docs, "")
    assert python_steps(encoded) == 1
    assert {r.doc_id: (r.n_tokens, r.exact) for r in encoded.collect()} == {1: (2, True), 2: (0, True)}
