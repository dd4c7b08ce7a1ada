"""Properties that hold for any input: ordered blocks equal a plain window; shares add up."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetqc.operators import capability as cap
from fleetqc.operators import pareto
from fleetqc.operators.sequence import block_window, core_rows, ordered_blocks

groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.one_of(st.none(), st.integers(-3, 3).map(float))),
    min_size=1,
    max_size=120,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=groups, blocks=st.integers(1, 40), before=st.integers(0, 4), after=st.integers(0, 3))
def test_blocks_equal_plain_window(spark, rows, blocks, before, after):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t int, v double")
    framed = ordered_blocks(df, ["t"], ["g"], before=before, after=after, blocks=blocks)
    w = block_window(["t"], ["g"]).rowsBetween(-before, after)
    got = core_rows(framed.select("*", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c")))
    plain = Window.partitionBy("g").orderBy("t").rowsBetween(-before, after)
    want = df.select("*", F.sum("v").over(plain).alias("s"), F.count("v").over(plain).alias("c"))
    assert sorted(got.collect()) == sorted(want.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(-50, 50, allow_nan=False), min_size=1, max_size=80))
def test_histogram_counts_sum_to_n_and_cpk_below_cp(spark, values):
    df = spark.createDataFrame([("s", v) for v in values], "site_id string, v double")
    counts = cap.histogram(df, "v", by=["site_id"]).agg(F.sum("count"), F.count("*")).first()
    assert counts[0] == len(values) and counts[1] == 30
    row = cap.capability_indices(df, "v", by=["site_id"]).first()
    if row.cp is not None and row.cpk is not None:
        assert row.cpk <= row.cp + 1e-12


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cats=st.lists(st.one_of(st.none(), st.sampled_from(list("abcdef"))), min_size=1, max_size=60))
def test_pareto_ends_at_one_hundred(spark, cats):
    df = spark.createDataFrame([(c,) for c in cats], "c string")
    rows = pareto.pareto_by_count(df, "c").orderBy("rank").collect()
    present = [c for c in cats if c is not None]
    assert sum(r["count"] for r in rows) == len(present)
    if rows:
        assert abs(rows[-1].cumulative_pct - 100.0) < 1e-9
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
