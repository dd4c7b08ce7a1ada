"""Model jobs: sane outputs on real tables, and the obvious cases on rows built here."""

from __future__ import annotations

import datetime as dt
import math
from fleetqc.operators.current import current_failures, current_readings
from fleetqc.sources.tables import read_table, registry_panels


def test_registry_dedup(spark, small_dir):
    registry = read_table(spark, small_dir, "panel_registry")
    assert registry_panels(registry).count() == registry.select("panel_id").distinct().count()
