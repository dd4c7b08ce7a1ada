"""Secret spans against a plain search, and held-out strings for the Markov models.

All secrets here are made up for the test.
"""

import random
import re
import string

from pyspark.sql import functions as F

from fleetqc.llm import secret_scan

PLAIN = {
    "assign": (re.compile(secret_scan.ASSIGNMENT, re.ASCII), lambda m: len(m[1]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}


def plain_spans(text):
    found = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(PLAIN.items()) for m in p.finditer(text or "") if ok(m)]
    return [f"{k}:{start}:{end}" for start, _, k, end in sorted(found)]


def test_fixed_patterns_match_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["password", "PassWd", "api_key", "token", "secret", ": ", "=", " = '", '"', "AKIA", "AKIAABCDEFGH1234", "0f" * 16, "ab12", "abcdefgh", "short", " ", "é", "😀", "\n", "x9+/=", "A1" * 8]
    texts = [None, "", "password: token: abcdefgh", "token=secret=abcdefghij", "é😀 " + "0f" * 20, "a" * 70000 + " password=abcdefgh1"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("secrets", F.lit(1)).repartition(3)
    rows = secret_scan.find_secrets(docs, [0.0] * 128 * 128).collect()
    assert {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets] for r in rows} == {i: plain_spans(t) for i, t in enumerate(texts)}
    assert all(texts[r.doc_id][s.start : s.end] == s.value for r in rows for s in r.secrets)


def test_models_tell_held_out_random_strings_from_identifiers(spark):
    rng = random.Random(4)
    words = "customer order count total value index list table reader writer open close next first last item price date".split()

    def random_string():
        return "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(28))

    def identifier():
        return "_".join(rng.choice(words) for _ in range(5))

    rows = [(random_string(), True) for _ in range(400)] + [(identifier(), False) for _ in range(400)]
    model = secret_scan.train(spark.createDataFrame(rows, "value string, random boolean"))
    texts = [(i, f"see {random_string() if i % 2 else identifier()} here") for i in range(200)]
    texts += [(300, "password=" + "Zk3" * 10), (301, None)]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert sum(got[i] == (["random"] if i % 2 else []) for i in range(200)) >= 196
    assert got[300] == ["assign"] and got[301] == []
    assert set(secret_scan.train(spark.createDataFrame([], "value string, random boolean"))) == {0.0}


def test_samples_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "token=abcdefgh12 ordinary_words here"), (2, None), (None, "")], "doc_id long, text string")
    got = {(r.value, r.random) for r in secret_scan.samples(docs).collect()}
    assert got == {("abcdefgh12", True), ("ordinary_words", False)}
    assert secret_scan.find_secrets(docs.where("false"), [0.0] * 128 * 128).count() == 0
