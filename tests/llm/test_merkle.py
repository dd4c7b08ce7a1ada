"""The Merkle manifest against trees built with hashlib, and proofs of changed records."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetqc.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, tree int, digest string, path string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def plain_tree(leaves):
    """The root, and the path of each leaf as (left, right) texts."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place - place % 8
            paths[i].append(("".join(level[start:place]), "".join(level[place + 1 : start + 8])))
        at = [place // 8 for place in at]
        level = [sha("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def plain_manifest(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [plain_tree([plain_leaf(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    return [
        (r[0], plain_leaf(r), subroot, root, path + top)
        for g, (subroot, paths), top in zip(groups, trees, above)
        for r, path in zip(g, paths)
    ]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 577, "é": 65, None: 9, "z": 1, "": 2}, {f"l{i}": 1 + i % 3 for i in range(11)}])
def test_manifest_equals_trees_built_by_hand(spark, sizes):
    rows = [(lang, i) for lang, n in sizes.items() for i in range(n)]
    random.Random(4).shuffle(rows)
    rows = [(i, lang, None if i % 7 == 3 else f"text é {place}", 1, "x", "y") for i, (lang, place) in enumerate(rows)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = merkle.manifest(docs, COLUMNS, keep=["text"]).withColumn("again", merkle.folded(F.col("leaf"), F.col("path")))
    got = got.withColumn("proof", merkle.proof_digest(F.col("path"))).collect()
    expected = plain_manifest(rows)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got) == sorted(expected)
    assert all(r.again == r.root and r.text == rows[r.doc_id][2] for r in got)
    assert all(r.proof == sha("".join(p.left + p.right for p in r.path)) for r in got)


def test_a_changed_record_leads_to_another_root(spark):
    docs = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(20)], "doc_id long, lang string, text string")
    now = F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))
    made = merkle.manifest(docs.withColumn("now", merkle.record_digest("doc_id", "lang", now)), COLUMNS, keep=["now"])
    changed = made.where(merkle.folded(F.col("now"), F.col("path")) != F.col("root"))
    assert [r.doc_id for r in changed.collect()] == [7]


def test_repeated_null_and_no_rows(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", "b"), (None, None, None), (1, "en", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = merkle.manifest(docs, COLUMNS).collect()
    key = str
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got), key=key) == sorted(plain_manifest(rows), key=key)
    assert merkle.manifest(docs.limit(0), COLUMNS).count() == 0
