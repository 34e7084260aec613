"""Kalman smoothing of many panels with user-supplied linear state-space systems.

Model per panel (one entity):  state  x_t = T x_{t-1} + e_t,  e ~ N(0, Q)
                               obs    y_t = Z x_t + u_t,      u ~ N(0, H)
with x_1 ~ N(a0, P0).  Missing observations are skipped element by element,
so mixed-frequency panels (an annual series observed only in Q4 next to
quarterly ones) are handled by the same filter.

Panels and systems are co-grouped by entity keys and smoothed in parallel with
``applyInPandas``; one panel is bounded by its calendar (a few hundred periods),
so each Python task holds only small matrices.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The smoother runs in Python workers; shipping this module's functions by value
# means executors need only numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYSTEM_FIELDS = ["transition", "loading", "state_cov", "obs_cov", "initial_mean", "initial_cov"]


def rts_smooth(y: np.ndarray, tr: np.ndarray, z: np.ndarray, q: np.ndarray, h: np.ndarray,
               a0: np.ndarray, p0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed state means and covariances (Kalman filter + Rauch-Tung-Striebel pass).

    Pseudo-inverses allow singular covariances, as of identities and lagged states.
    """
    n, m = y.shape[0], tr.shape[0]
    a_pred = np.zeros((n, m))
    p_pred = np.zeros((n, m, m))
    a_filt = np.zeros((n, m))
    p_filt = np.zeros((n, m, m))
    a, p = a0.astype(float), p0.astype(float)
    for t in range(n):
        if t > 0:
            a = tr @ a
            p = tr @ p @ tr.T + q
        a_pred[t], p_pred[t] = a, p
        seen = ~np.isnan(y[t])
        if seen.any():
            zt = z[seen]
            f = zt @ p @ zt.T + h[np.ix_(seen, seen)]
            gain = p @ zt.T @ np.linalg.pinv(f, hermitian=True)
            a = a + gain @ (y[t, seen] - zt @ a)
            p = p - gain @ zt @ p
        a_filt[t], p_filt[t] = a, p
    a_s, p_s = a_filt.copy(), p_filt.copy()
    for t in range(n - 2, -1, -1):
        j = p_filt[t] @ tr.T @ np.linalg.pinv(p_pred[t + 1], hermitian=True)
        a_s[t] = a_filt[t] + j @ (a_s[t + 1] - a_pred[t + 1])
        p_s[t] = p_filt[t] + j @ (p_s[t + 1] - p_pred[t + 1]) @ j.T
    return a_s, p_s


def _mat(v) -> np.ndarray:
    return np.array([np.asarray(r, dtype=float) for r in v], dtype=float)


def _output_schema(panel: DataFrame, keys: list[str], time_col: str) -> T.StructType:
    key_fields = [f for f in panel.schema.fields if f.name in keys]
    return T.StructType([*key_fields, panel.schema[time_col],
                         T.StructField("column_name", T.StringType()),
                         T.StructField("observed", T.DoubleType()),
                         T.StructField("smoothed", T.DoubleType()),
                         T.StructField("smoothed_sd", T.DoubleType())])


def _smooth_group(pdf: pd.DataFrame, keys: list[str], time_col: str, columns: list[str],
                  system: dict[str, np.ndarray]) -> pd.DataFrame:
    """Long smoothed output of one panel (rows sorted by time) under ``system``."""
    y = pdf[columns].to_numpy(dtype=float)
    z = system["loading"]
    a_s, p_s = rts_smooth(y, system["transition"], z, system["state_cov"], system["obs_cov"],
                          system["initial_mean"], system["initial_cov"])
    fitted = a_s @ z.T
    sd = np.sqrt(np.maximum(np.einsum("ij,tjk,ik->ti", z, p_s, z), 0.0))
    never = np.isnan(y).all(axis=0)
    fitted[:, never] = np.nan
    sd[:, never] = np.nan
    parts = []
    for i, c in enumerate(columns):
        part = pdf[[*keys, time_col]].copy()
        part["column_name"] = c
        part["observed"] = y[:, i]
        part["smoothed"] = fitted[:, i]
        part["smoothed_sd"] = sd[:, i]
        parts.append(part)
    return pd.concat(parts, ignore_index=True)


def kalman_smooth(panel: DataFrame, system: DataFrame, keys: list[str], time_col: str,
                  columns: list[str]) -> DataFrame:
    """Smooth the wide ``panel`` (one row per keys and period) with each key's ``system``.

    ``system`` holds one row per key with ``transition``, ``loading``,
    ``state_cov``, ``obs_cov``, ``initial_cov`` as ``array<array<double>>`` and
    ``initial_mean`` as ``array<double>``; the loading maps the state onto
    ``columns`` in order.  Output is long: ``keys..., time_col, column_name,
    observed, smoothed, smoothed_sd``.  A column never observed in a panel gets
    NULL smoothed values.
    """
    out_schema = _output_schema(panel, keys, time_col)

    def smooth(rows: pd.DataFrame) -> pd.DataFrame:
        is_system = rows["_is_system"].to_numpy(dtype=bool)
        pdf, sys_rows = rows[~is_system], rows[is_system]
        if pdf.empty or sys_rows.empty:
            return pd.DataFrame(columns=out_schema.fieldNames())
        s = sys_rows.iloc[0]
        system_arrays = {f: _mat(s[f]) for f in SYSTEM_FIELDS if f != "initial_mean"}
        system_arrays["initial_mean"] = np.asarray(s["initial_mean"], dtype=float)
        return _smooth_group(pdf.sort_values(time_col), keys, time_col, columns, system_arrays)

    # Each key's system travels as one extra row of its group (panel columns
    # NULL there, system columns NULL on panel rows), so one grouped
    # applyInPandas sees a panel and its system together after a single
    # shuffle by the keys.
    left = panel.select(*keys, time_col, *columns, F.lit(False).alias("_is_system"))
    right = system.select(*keys, *SYSTEM_FIELDS, F.lit(True).alias("_is_system"))
    rows = left.unionByName(right, allowMissingColumns=True)
    return rows.groupBy(*keys).applyInPandas(smooth, out_schema)


def local_level_arrays(y: np.ndarray, signal_to_noise: float = 1.0,
                       diffuse: float = 1e6) -> dict[str, np.ndarray]:
    """The local-level system of one panel (rows in time order); see ``local_level_system``."""
    k = y.shape[1]
    dy = np.diff(y, axis=0)
    n = np.sum(~np.isnan(dy), axis=0)
    var = np.full(k, np.nan)
    enough = n >= 2
    if enough.any():
        var[enough] = np.nanvar(dy[:, enough], axis=0, ddof=1)
    h = np.where(np.isfinite(var), var / (signal_to_noise + 2), 1.0)
    return {"transition": np.eye(k), "loading": np.eye(k),
            "state_cov": np.diag(h * signal_to_noise), "obs_cov": np.diag(h),
            "initial_mean": np.zeros(k), "initial_cov": np.eye(k) * diffuse}


def kalman_smooth_local_level(panel: DataFrame, keys: list[str], time_col: str, columns: list[str],
                              signal_to_noise: float = 1.0, diffuse: float = 1e6) -> DataFrame:
    """``kalman_smooth`` under each key's ``local_level_system``, in one grouped pass.

    The system depends only on the key's own rows, so it is estimated inside
    the grouped function: the panel is read once and shuffled once, instead
    of being computed a second time to build the system table.
    """
    out_schema = _output_schema(panel, keys, time_col)

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=out_schema.fieldNames())
        pdf = pdf.sort_values(time_col)
        y = pdf[columns].to_numpy(dtype=float)
        return _smooth_group(pdf, keys, time_col, columns,
                             local_level_arrays(y, signal_to_noise, diffuse))

    return panel.select(*keys, time_col, *columns).groupBy(*keys).applyInPandas(smooth, out_schema)


def local_level_system(panel: DataFrame, keys: list[str], time_col: str, columns: list[str],
                       signal_to_noise: float = 1.0, diffuse: float = 1e6) -> DataFrame:
    """Independent local-level (random walk plus noise) models, one per column.

    Variances come from each key's data: with Var(dy) = Q + 2H and Q = r*H for
    signal-to-noise ratio r, H = Var(dy) / (r + 2).  A column without two
    consecutive observations gets unit variances.  Computed by one window over
    the key's periods and one aggregation.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    diffs = panel.select(*keys, *[(F.col(c) - F.lag(c).over(w)).alias(c) for c in columns])
    var = diffs.groupBy(*keys).agg(*[F.var_samp(c).alias(c) for c in columns])
    k = len(columns)

    def eye(scale):
        return F.array(*[F.array(*[(scale if i == j else F.lit(0.0)) for j in range(k)]) for i in range(k)])

    def diag(values):
        return F.array(*[F.array(*[(values[i] if i == j else F.lit(0.0)) for j in range(k)])
                         for i in range(k)])

    h = [F.coalesce(F.col(c) / (signal_to_noise + 2), F.lit(1.0)) for c in columns]
    q = [hv * signal_to_noise for hv in h]
    return var.select(*keys, eye(F.lit(1.0)).alias("transition"), eye(F.lit(1.0)).alias("loading"),
                      diag(q).alias("state_cov"), diag(h).alias("obs_cov"),
                      F.array(*[F.lit(0.0)] * k).alias("initial_mean"),
                      eye(F.lit(diffuse)).alias("initial_cov"))
