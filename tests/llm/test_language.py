"""Language identification on held-out documents and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from fleetqc.llm import language
from fleetqc.llm.tables import read


def test_codewords_are_far_apart():
    for n in (2, 4, 7, 8, 40):
        codes = language.codewords(n)
        distance = [int((codes[i] != codes[j]).sum()) for i in range(n) for j in range(i)]
        assert min(distance) >= codes.shape[1] // 2


def test_held_out_accuracy(spark, medium_dir):
    docs = read(spark, medium_dir, "documents")
    held = F.col("doc_id") % 3 == 0
    model = language.train(docs.where(~held))
    found = language.identify(docs.where(held), model).join(docs, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 300 and right > 0.95


def test_odd_rows_have_defined_results(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr"), ("no label", None), (None, "fr"), ("123", "xx")],
        "text string, lang string",
    )
    model = language.train(labelled)
    assert model.languages == ["en", "fr"]
    rows = [(1, None), (2, ""), (3, "12 ?!"), (4, "the dog"), (4, "the dog"), (None, "le chien"), (5, "le chat " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    got = language.identify(docs, model).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "en", "fr", "fr"]
    assert all(0 <= r.score <= 1 for r in got) and [r.score for r in got[:3]] == [0, 0, 0]
    nothing = language.train(labelled.where("false"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    one = language.train(labelled.where("lang = 'en'"))
    assert {r.lang_pred for r in language.identify(docs, one).collect()} == {"und", "en"}


def test_equal_fits_are_ambiguous():
    model = language.Model(["a", "b"], language.codewords(2), np.zeros((language.BUCKETS, 1), np.float32))
    assert language.decode(model, language.ngram_counts("word")) == ("a", 0.5, True)
