"""Kalman smoothing: exact observations are kept and gaps are bridged linearly."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrolake.operators.statespace import (
    kalman_smooth, kalman_smooth_local_level, local_level_system, rts_smooth)


def test_random_walk_gap_is_bridged_linearly():
    y = np.array([[1.0], [np.nan], [np.nan], [4.0], [5.0]])
    a, _ = rts_smooth(y, np.eye(1), np.eye(1), np.eye(1), np.eye(1) * 1e-10,
                      np.zeros(1), np.eye(1) * 1e8)
    assert a[:, 0] == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0], abs=1e-5)


def test_singular_system_with_a_lagged_state():
    # The second state repeats the first one period later and has no noise of its own.
    y = np.array([[1.0, np.nan], [np.nan, np.nan], [3.0, np.nan]])
    a, _ = rts_smooth(y, np.array([[1.0, 0.0], [1.0, 0.0]]), np.eye(2), np.diag([1.0, 0.0]),
                      np.zeros((2, 2)), np.zeros(2), np.diag([1e6, 0.0]))
    assert a[:, 0] == pytest.approx([1.0, 2.0, 3.0], abs=1e-4)
    assert a[1:, 1] == pytest.approx([1.0, 2.0], abs=1e-4)


def test_panels_smoothed_per_entity(spark):
    rows = [("A", 1, 1.0, None), ("A", 2, None, None), ("A", 3, 3.0, None),
            ("B", 1, 10.0, None), ("B", 2, 20.0, None)]
    panel = spark.createDataFrame(rows, "entity string, t int, x double, never double")
    eye = F.array(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0)))
    tiny = F.array(F.array(F.lit(1e-10), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1e-10)))
    system = panel.select("entity").distinct().select(
        "entity", eye.alias("transition"), eye.alias("loading"), eye.alias("state_cov"),
        tiny.alias("obs_cov"), F.array(F.lit(0.0), F.lit(0.0)).alias("initial_mean"),
        F.array(F.array(F.lit(1e8), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1e8))).alias("initial_cov"))
    out = kalman_smooth(panel, system, ["entity"], "t", ["x", "never"]).toPandas()
    x = out[out.column_name == "x"].set_index(["entity", "t"])["smoothed"]
    assert x[("A", 2)] == pytest.approx(2.0, abs=1e-5)
    assert x[("B", 2)] == pytest.approx(20.0, abs=1e-5)
    never = out[out.column_name == "never"]["smoothed"]
    assert all(v is None or math.isnan(v) for v in never)


def test_one_pass_local_level_equals_system_table(spark):
    # Gaps, a column seen once, a column never seen and a one-row panel.
    rows = [("A", 1, 1.0, 5.0, None), ("A", 2, None, None, None), ("A", 3, 3.5, None, None),
            ("A", 4, 2.0, None, None), ("A", 5, 6.0, None, None), ("A", 6, 5.5, None, None),
            ("B", 1, 10.0, 1.0, None), ("B", 2, 20.0, 2.0, None), ("B", 3, 15.0, 2.5, None),
            ("C", 1, 7.0, None, None)]
    panel = spark.createDataFrame(rows, "entity string, t int, x double, y double, never double")
    cols = ["x", "y", "never"]
    system = local_level_system(panel, ["entity"], "t", cols, signal_to_noise=0.5)
    general = kalman_smooth(panel, system, ["entity"], "t", cols).toPandas()
    one_pass = kalman_smooth_local_level(panel, ["entity"], "t", cols, signal_to_noise=0.5).toPandas()
    key = ["entity", "t", "column_name"]
    a = general.sort_values(key).reset_index(drop=True)
    b = one_pass.sort_values(key).reset_index(drop=True)
    assert list(a.columns) == list(b.columns)
    assert a[key].equals(b[key])
    for c in ["observed", "smoothed", "smoothed_sd"]:
        assert np.allclose(a[c].to_numpy(dtype=float), b[c].to_numpy(dtype=float),
                           rtol=1e-9, atol=1e-12, equal_nan=True)
