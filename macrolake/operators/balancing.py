"""Least adjustments that make tables of accounts add up.

Statistical offices publish totals and their parts from different sources, so they seldom
agree to the last digit, and some are not published at all.  Given linear identities, each
row's values are moved as little as possible, relative to their own size, until every
identity holds; values that are absent are free, and come out where the others leave them
only one possibility.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A value may move as easily as one of at least this share of the row's largest.
LEAST_SCALE = 0.001


def identity_matrix(identities: dict[str, dict[str, int]], names: list[str]) -> np.ndarray:
    """One row per identity, ``left - parts``, over the columns ``names``."""
    matrix = np.zeros((len(identities), len(names)))
    for row, (left, parts) in zip(matrix, identities.items()):
        row[names.index(left)] = 1
        for name, sign in parts.items():
            row[names.index(name)] -= sign
    return matrix


def _balance_alike(values: np.ndarray, known: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """`balance` for rows that all have values in the columns ``known``."""
    observed, absent = values[:, known], matrix[:, ~known]
    left, size, right = np.linalg.svd(absent)
    rank = int((size > 1e-9).sum())
    # Combinations of the identities in which no absent value occurs.
    among = left[:, rank:].T @ matrix[:, known]
    largest = np.abs(observed).max(axis=1, keepdims=True)
    unit = np.where(largest > 0, largest, 1.0)
    moved = observed / unit
    ease = np.maximum(np.abs(moved), LEAST_SCALE) ** 2
    spread = np.einsum("ic,nc,jc->nij", among, ease, among)
    for _ in range(2):  # the second time removes what rounding left
        multipliers = np.linalg.solve(spread, (moved @ among.T)[:, :, None])[:, :, 0]
        moved = moved - ease * (multipliers @ among)
    out = np.full(values.shape, np.nan)
    out[:, known] = moved * unit
    if rank:
        filled = -(out[:, known] @ matrix[:, known].T) @ np.linalg.pinv(absent).T
        free = np.abs(right[rank:]).max(axis=0, initial=0.0) > 1e-9
        out[:, ~known] = np.where(free, np.nan, filled)
    return out


def balance(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``values`` (row, column; NaN if absent) adjusted until ``matrix @ row`` is 0 for each row.

    Minimises the sum of squared changes, each divided by the greater of the value's size
    and `LEAST_SCALE` times the row's largest.  Absent values stay NaN unless the identities
    determine them.
    """
    out = np.full(values.shape, np.nan)
    patterns, which = np.unique(~np.isnan(values), axis=0, return_inverse=True)
    for i, known in enumerate(patterns):
        if known.any():
            rows = which.ravel() == i
            out[rows] = _balance_alike(values[rows], known, matrix)
    return out


def balance_rows(rows: DataFrame, keys: list[str], identities: dict[str, dict[str, int]],
                 name_col: str = "series", value_col: str = "value") -> DataFrame:
    """Balance the long table ``rows``, with one account for each combination of ``keys``.

    Returns ``keys``, ``name_col``, ``value_col``, ``balanced`` and ``is_filled``, for every
    name with a value or with a result.  Names outside the identities, and values that are
    null or not finite, are ignored.
    """
    names = list(dict.fromkeys(n for left, parts in identities.items() for n in [left, *parts]))
    matrix = identity_matrix(identities, names)
    finite = F.abs(value_col) < float("inf")
    wide = (rows.where(F.col(name_col).isin(names) & finite).groupBy(*keys)
            .agg(*[F.max(F.when(F.col(name_col) == n, F.col(value_col).cast("double"))).alias(f"v{i}")
                   for i, n in enumerate(names)]))
    columns = [f"v{i}" for i in range(len(names))]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[columns].to_numpy(float)
            balanced = balance(values, matrix)
            row, column = np.nonzero(~np.isnan(balanced))
            out = batch[keys].iloc[row].reset_index(drop=True)
            out[name_col] = np.array(names, object)[column]
            out[value_col] = values[row, column]
            out["balanced"] = balanced[row, column]
            yield out

    kinds = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    value = F.when(~F.isnan(value_col), F.col(value_col))
    return (wide.mapInPandas(solve, f"{kinds}, `{name_col}` string, `{value_col}` double, balanced double")
            .select(*keys, name_col, value.alias(value_col), "balanced", value.isNull().alias("is_filled")))
