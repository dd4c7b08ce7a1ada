"""Nearest-example toxicity: exact search, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetqc.llm import toxicity
from fleetqc.llm.tables import read


@pytest.fixture(scope="module")
def trained(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = read(spark, folder, "documents").join(read(spark, folder, "labels"), "doc_id")
    held = F.col("doc_id") % 5 == 0
    return docs.where(held), toxicity.train(docs, docs.where(~held).select("doc_id", "toxic"))


def test_held_out_accuracy(trained):
    held, index = trained
    rows = toxicity.score(held, index).join(held.select("doc_id", "toxic"), "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic)
    wrong = sum(r.predicted for r in rows if not r.toxic)
    assert caught > 0.75 * sum(r.toxic for r in rows)
    assert wrong < 0.02 * len(rows)
    brier = np.mean([(r.score - r.toxic) ** 2 for r in rows])
    assert brier < 0.04


@pytest.mark.parametrize("block", [1, 3, 64])
def test_search_by_blocks_equals_brute_force_over_all_words(block):
    rng = random.Random(block)
    words = [f"w{i}" for i in range(400)]

    def text():
        return {w: rng.randrange(1, 5) for w in rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randrange(1, 60))}

    examples = [(str(i), float(rng.random() < 0.3), text()) for i in range(150)] + [("empty", 0.0, {})]
    scale = toxicity.label_scale(examples, {w: rng.randrange(900) for w in words}, 1000)
    assert set(scale) == {w for e in examples for w in e[2]}
    index = toxicity.Index(examples, scale, 5, block)

    def cosine(a, b):
        a, b = ({w: n**0.5 * scale[w] for w, n in x.items() if w in scale} for x in (a, b))
        size = (sum(x * x for x in a.values()) * sum(x * x for x in b.values())) ** 0.5
        return sum(x * b.get(w, 0) for w, x in a.items()) / size if size else 0.0

    for _ in range(100):
        query = text()
        expected = sorted((cosine(query, e[2]) for e in examples), reverse=True)[:5]
        at, found = index.nearest(*index.vector(query))
        assert np.allclose(found, expected)
        by_name = {e[0]: e[2] for e in examples}
        assert np.allclose([cosine(query, by_name[index.names[i]]) for i in at], found)


def test_texts_are_looked_up_together_with_the_results_of_each_alone(monkeypatch):
    rng = random.Random(5)

    def text():
        return " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + int(rng.random() ** 3 * 26))}" for _ in range(rng.randrange(40)))

    examples = [(str(i), float(i % 3 == 0), dict(toxicity.terms(text()))) for i in range(200)]
    examples += [(f"copy {name}", share, counts) for name, share, counts in examples[:50]]
    index = toxicity.Index(examples, toxicity.label_scale(examples, {}, 1000), 5, 8)
    texts = [*(text() for _ in range(300)), None, "", "unknown"]
    alone = [next(index.scores([t])) for t in texts]
    sizes, look_up = [], index.nearest_to_each
    monkeypatch.setattr(index, "nearest_to_each", lambda vectors: sizes.append(len(vectors)) or look_up(vectors))
    together = [*index.scores(texts)]
    assert sizes == [128, 128, 47]
    assert [evidence for _, evidence in together] == [evidence for _, evidence in alone]
    assert np.allclose([share for share, _ in together], [share for share, _ in alone], rtol=0, atol=1e-9)


def test_long_texts_are_looked_up_in_smaller_groups():
    vectors = [(np.arange(n), np.ones(n)) for n in (30_000, 30_000, 10, 60_000, 5)]
    assert [[len(place) for place, _ in group] for group in toxicity.grouped(vectors)] == [[30_000, 30_000], [10, 60_000], [5]]


def test_one_text_with_both_labels_votes_by_their_mean(spark):
    rows = [(1, "same words", 0), (2, "same words", 1), (3, "other text", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.train(labelled, labelled)
    assert dict(zip(index.names, index.toxic)) == {"1": 0.5, "3": 0.0}


def test_odd_rows_have_defined_results(spark):
    # Texts and labels made up for this test.
    rows = [(i, f"you are vile {i}", 1) for i in range(12)] + [(i, f"a fine day {i} again", 0) for i in range(12, 60)]
    rows += [(60, None, 1), (61, "no label", None), (62, "odd label", 7), (None, "a fine walk", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.train(labelled, labelled)
    texts = [(1, None), (2, ""), (3, "vile vile"), (3, "vile vile"), (None, "a fine day"), (4, "12 !"), (5, "fine " * 100000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("x"))
    got = toxicity.score(docs, index).collect()
    assert [r.predicted for r in got if r.doc_id != 1 and r.doc_id != 2 and r.doc_id != 4] == [1, 1, 0, 0]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = toxicity.train(labelled.where("false"), labelled.where("false"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}
