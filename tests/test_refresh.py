"""Refreshing the snapshot from increments equals building it at once."""

from __future__ import annotations

import threading

import pytest
from cadenza.session import at_once
from cadenza.sources.tables import rows_from_driver
from tests.compare import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_steps_that_need_no_other_run_at_the_same_time(spark):
    met = threading.Barrier(2, timeout=30)

    def step(n):
        met.wait()  # passes only if both steps have started
        return spark.range(n).count()

    assert at_once(spark, lambda: step(3), lambda: step(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, lambda: 1, lambda: 1 // 0)


def test_small_tables_from_the_driver_keep_maps_and_nulls(spark):
    rows = [("a", {1: "x", 7: "y"}), (None, {})]
    made = rows_from_driver(spark, rows, "name string, places map<int, string>")
    assert [tuple(r) for r in made.collect()] == rows
