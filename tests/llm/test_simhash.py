"""SimHash fingerprints, covering masks and components against brute force."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetqc.llm import simhash
from fleetqc.llm.components import components


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, radius=3):
    root = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in itertools.combinations(zip(ids, prints), 2):
            if (x ^ y).bit_count() <= radius and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_every_difference_within_the_radius_is_left_out_by_a_mask():
    masks = simhash.covering_masks(list(range(64)), 3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        difference = sum(1 << b for b in bits)
        assert any(not m & difference for m in masks)


def test_fingerprints_and_components_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one", "two words", "ÉTÉ été Été", "a " * 5000]
    base = [rng.choice(words) for _ in range(400)]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.choice([0, 1, 2, 6])):
            near[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    root = plain_components(prints, list(range(len(texts))))
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in range(len(texts))}
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


@pytest.mark.parametrize("bucket", [2, 7, 4096])
def test_links_connect_what_brute_force_connects_for_any_bucket_size(spark, bucket):
    rng = random.Random(bucket)
    centre = rng.getrandbits(63)
    values = {centre}
    for _ in range(150):
        values.add(rng.choice(sorted(values)) ^ sum(1 << b for b in rng.sample(range(63), rng.choice([1, 2, 3, 4, 5]))))
    values |= {rng.getrandbits(63) for _ in range(50)}
    values = sorted(values)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(3)
    edges = simhash.links(prints, 3, bucket)
    assert all((r.a ^ r.b).bit_count() <= 64 for r in edges.collect())
    got = {r.node: r.root for r in components(edges).collect()}
    expected = plain_components(values, values)
    assert {v: got.get(v, v) for v in values} == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(chain).collect()} == {0}
    assert components(chain.where("a < 0")).count() == 0


def test_empty_repeated_and_null_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    rows = [(1, "same text here now"), (1, "same text here now"), (None, "same text here now"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("1", "1"), ("1", "1"), ("None", "1"), ("None", "None")]


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (3, "a b c d", 1), (None, "a b c d", 2), (5, "other words in this text", 3), (None, None, 4), (None, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    assert sorted(r.n for r in simhash.one_of_each(docs).collect()) in ([1, 3, 4], [1, 3, 5])
    assert simhash.one_of_each(docs).columns == docs.columns
    assert simhash.one_of_each(docs.limit(0)).count() == 0
