"""Stupid-backoff scores against a plain computation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetqc.llm import language_model


def plain_scores(texts, order):
    words = [[None, *(t or "").lower().split()] for t in texts]
    own = [Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1)) for ws in words]
    every = Counter()
    for c in own:
        every.update(c)
    total = sum(len(ws) - 1 for ws in words)

    def one(gram, mine):
        if len(gram) == 1:
            return math.log(every[gram] / total)
        others = every[gram] - mine[gram]
        return math.log(others / every[gram[:-1]]) if others else math.log(0.4) + one(gram[1:], mine)

    def mean(ws, mine):
        return sum(one(tuple(ws[max(0, i + 1 - order) : i + 1]), mine) for i in range(1, len(ws))) / (len(ws) - 1)

    return [mean(ws, mine) if len(ws) > 1 else None for ws, mine in zip(words, own)]


@pytest.mark.parametrize(("order", "block"), [(2, 12_000_000), (3, 5_000), (4, 5_000)])
def test_scores_match_a_plain_computation(spark, monkeypatch, order, block):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    rng = random.Random(9)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(600)] + ["É", "The", "the"]
    texts = [None, "", " \n ", "one", "w1 " * 5000] + [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 80))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("x")).repartition(4)
    got = {r.doc_id: (r.n_words, r.log_score) for r in language_model.score(docs, order).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(plain_scores(texts, order)):
        assert got[i][0] == len((texts[i] or "").split())
        assert got[i][1] == (expected if expected is None else pytest.approx(expected, abs=1e-4))


def test_rare_words_score_below_frequent_ones_in_a_large_vocabulary(spark):
    # 70,000 words that occur twice each; words made up for the test.
    rare = [" ".join(f"r{j}" for j in range(i, i + 1000)) for i in range(0, 70_000, 1000)]
    texts = [*rare, *(" ".join(reversed(t.split())) for t in rare), "r5 r900 r77", "the the the", *["the and the"] * 500]
    got = {r.doc_id: r.log_score for r in language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[140] < got[141] - 5


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b"), (None, None)], "doc_id long, text string")
    rows = language_model.score(docs).collect()
    assert sorted((str(r.doc_id), r.n_words) for r in rows) == [("1", 3), ("1", 3), ("None", 0), ("None", 2)]
    assert language_model.score(docs.where("false")).count() == 0
