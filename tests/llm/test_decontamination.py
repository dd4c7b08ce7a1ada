"""Winnowing against a search that compares every window."""

import random
import re

from fleetqc.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, span=10):
    words, hit, found = plain_words(text), set(), set()
    for item, other in items:
        other = plain_words(other)
        n = min(span, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit)


def test_hits_match_a_comparison_of_all_windows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "日本", "x"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.choice([10, 11, 25, 60]))) for i in range(30)]
    items += [(30, "Only Three words"), (31, "x"), (32, None), (33, " .,"), (34, "a " * 40), (35, "nine " * 9), (30, "Only Three words")]
    texts = [None, "", "...", "ONLY three: Words", "a " * 3000, "nine " * 30, text(9), text(5000)]
    for _ in range(120):
        source = plain_words(rng.choice(items[:30])[1])
        start = rng.randrange(len(source))
        part = source[start : start + rng.choice([5, 9, 10, 11, 30])]
        texts.append(text(rng.randrange(30)).replace("x", "") + " ".join(part).title() + " " + text(rng.randrange(30)).replace("x", ""))
    texts.append(texts[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 n_hit", "'' words").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, "three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two")], "item_id long, text string")
    assert decontamination.benchmark_hits(docs.where("false"), benchmark).count() == 0
    assert not any(r.contaminated for r in decontamination.benchmark_hits(docs, benchmark.where("false")).collect())
    got = decontamination.benchmark_hits(docs, benchmark).collect()
    assert sorted((r.n_hit, r["items"], r.contaminated) for r in got) == [(0, [], False), (2, [], True), (2, [], True)]
