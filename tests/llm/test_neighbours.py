"""Multi-probe hashing against brute force."""

import numpy as np
import pytest

from fleetqc.llm import neighbours
from fleetqc.llm.tables import read


def plain(ids, x, k):
    found = {}
    for i in range(0, len(ids)):
        if ids[i] % 100 == 0:
            d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, d)) if ids[j] != ids[i]][:k]
            found[ids[i]] = [(int(ids[j]), d[j]) for j in order]
    return found


def test_recall_and_exact_scores(spark, data_root):
    vectors = read(spark, f"{data_root}/sf0.1", "embeddings")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    rows = vectors.collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    expected = plain(ids, x, 10)
    hits = sum((r.query_id, r.vec_id) in {(q, v) for q in expected for v, _ in expected[q]} for r in got)
    assert hits >= 0.9 * sum(map(len, expected.values()))
    where = {i: n for n, i in enumerate(ids)}
    assert all(abs(r.score - np.linalg.norm(x[where[r.query_id]] - x[where[r.vec_id]])) < 1e-9 for r in got)


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    centre = [1.0, 2.0, 3.0]
    rows = [(i, centre) for i in range(1500)] + [(i, [float(v) for v in rng.normal(size=3)]) for i in range(1500, 1600)]
    rows += [(1600, None), (1700, [0.0, 0.0, 0.0]), (1800, [1.0, None, 2.0]), (1900, [float("nan"), 1.0, 1.0]), (2000, [float("inf"), 1.0, 1.0]), (None, centre), (0, centre)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' key", "1 score").repartition(5)
    got = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0 or vec_id is null")).collect()
    for query in range(0, 1500, 100):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert mine == [(n + 1, i, 0.0) for n, i in enumerate([i for i in range(12) if i != query][:10])]
    assert {r.query_id for r in got} <= set(range(0, 1600, 100))
    assert neighbours.nearest(vectors.where("vec_id = 1"), vectors.where("vec_id = 1")).count() == 0
    assert neighbours.nearest(vectors.where("false"), vectors).count() == 0


def test_isolated_vectors_find_k_neighbours(spark):
    rng = np.random.default_rng(4)
    x = np.concatenate((rng.normal(size=(700, 8)), 1000 * rng.normal(size=(30, 8))))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id >= 700")).collect()
    for i in range(700, 730):
        order = np.argsort(((x - x[i]) ** 2).sum(axis=1))
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == i] == order[1:11].tolist()


def test_repeated_rows_do_not_displace_neighbours(spark):
    rows = [(i, [1.0 + i / 1000, 1.0]) for i in range(30)]
    vectors = spark.createDataFrame(rows + rows[:2] * 40, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 11))


def test_vectors_of_unequal_length_raise_an_error(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0, 3.0, 4.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="unequal length"):
        neighbours.nearest(vectors, vectors, k=1).collect()


def test_the_slot_width_ignores_copies():
    x = np.random.default_rng(5).normal(size=(100, 8))
    assert np.isclose(neighbours.sample_width(np.repeat(x, 20, axis=0), 10, 2.2), neighbours.sample_width(x, 10, 2.2))


def test_probes_visit_the_own_bucket_first_and_never_repeat():
    order = neighbours.probing_order(8, 80)
    assert order[0] == () and len(set(order)) == 80
    model = neighbours.draw_tables(16, 1.0, 3, 8)
    x = np.random.default_rng(0).normal(size=(50, 16))
    visited = neighbours.probe_keys(model, x, order)
    assert (visited[:, :, 0] == neighbours.slots(model, x)[0]).all()
    assert all(len(set(keys)) == 80 for one in visited for keys in one)
