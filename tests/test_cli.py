"""The command-line runner writes a job's result."""

from __future__ import annotations

import tempfile

from fleetqc.__main__ import jobs, main


def test_runner_writes_a_job(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/reliability"
    assert main(["reliability_by_site", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "stream_capability" in jobs() and "out_of_control_panels" in jobs()
