"""The ordered-block helper gives what a plain window gives, however the order is cut."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetqc.operators.sequence import block_window, core_rows, ordered_blocks, running_total


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # One hot group with most rows, several small ones, one with a single row.
    for g, n in (("hot", 300), ("a", 5), ("b", 2), ("c", 1), ("d", 40)):
        for i in range(n):
            rows.append((g, i, rng.choice([1.0, 2.0, 3.0, None, 2.5])))
    rng.shuffle(rows)
    return rows


def test_lag_and_lead_match_plain_window(spark):
    df = spark.createDataFrame(_rows(7), "g string, t int, v double")
    for blocks in (1, 3, 17, 64):
        framed = ordered_blocks(df, ["t"], ["g"], before=3, after=2, blocks=blocks)
        w = block_window(["t"], ["g"])
        got = core_rows(
            framed.select("*", F.lag("v", 3).over(w).alias("lag3"), F.lead("t", 2).over(w).alias("lead2"), F.sum("v").over(w.rowsBetween(-3, 2)).alias("s"))
        )
        plain = Window.partitionBy("g").orderBy("t")
        want = df.select(
            "*", F.lag("v", 3).over(plain).alias("lag3"), F.lead("t", 2).over(plain).alias("lead2"), F.sum("v").over(plain.rowsBetween(-3, 2)).alias("s")
        )
        assert sorted(got.collect()) == sorted(want.collect()), blocks


def test_positions_number_the_total_order(spark):
    df = spark.createDataFrame(_rows(3), "g string, t int, v double")
    framed = core_rows(ordered_blocks(df, ["t"], ["g"], blocks=11), keep_position=True)
    got = [(r.g, r.t, r._pos) for r in framed.collect()]
    expected = sorted((g, t) for g, t, _ in _rows(3))
    assert sorted(got, key=lambda x: x[2]) == [(g, t, i + 1) for i, (g, t) in enumerate(expected)]


def test_running_total_per_group(spark):
    df = spark.createDataFrame(_rows(5), "g string, t int, v double")
    got = running_total(df, "v", ["t"], ["g"], blocks=9).select("g", "t", "running_total").collect()
    plain = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "t", F.sum(F.coalesce("v", F.lit(0.0))).over(plain).alias("running_total")).collect()
    assert sorted(got) == sorted(want)
