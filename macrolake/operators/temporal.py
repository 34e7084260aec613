"""Quarterly paths behind annual averages.

A year's value is the mean of its four quarters, so it says something about each of them.
Of all quarterly paths with the given yearly means, the smoothest one (least squared
change from quarter to quarter) is estimated, with the error that remains if quarterly
changes are independent and normal.

A path is bounded by its calendar, so each is solved whole in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def smoothest_path(years: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of all quarters from the first to the last of ``years``, and their errors.

    The errors are NaN for a single year, whose path is flat.
    """
    n = 4 * int(years[-1] - years[0] + 1)
    average = np.zeros((len(years), n))
    for row, first in enumerate(4 * (years - years[0])):
        average[row, first:first + 4] = 0.25
    change = np.diff(np.eye(n), axis=0)
    # Directions in which the path can move without touching a yearly mean.
    _, _, directions = np.linalg.svd(average)
    free = directions[len(years):].T
    start = average.T @ means * 4
    inverse = np.linalg.inv((change @ free).T @ (change @ free))
    path = start - free @ inverse @ (change @ free).T @ change @ start
    if len(years) == 1:
        return path, np.full(n, np.nan)
    variance = np.sum(np.diff(path) ** 2) / (len(years) - 1)
    return path, np.sqrt(variance * np.einsum("ij,jk,ik->i", free, inverse, free))


def quarterly_from_annual(rows: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """``keys``, ``quarter``, ``value`` and ``se`` from rows of ``keys``, ``year`` and a yearly mean.

    Each key has one row a year at most; years without one constrain nothing.
    """
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("quarter", T.DateType()),
                           T.StructField("value", T.DoubleType()), T.StructField("se", T.DoubleType())])

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("year")
        years = group["year"].to_numpy()
        value, se = smoothest_path(years, group["mean"].to_numpy(float))
        first = pd.Period(year=int(years[0]), quarter=1, freq="Q")
        quarters = pd.period_range(first, periods=len(value), freq="Q").to_timestamp().date
        return pd.DataFrame({**{k: group[k].iloc[0] for k in keys}, "quarter": quarters, "value": value,
                             "se": pd.Series(se).astype(object).where(~np.isnan(se), None)})

    return (rows.select(*keys, "year", F.col(value_col).cast("double").alias("mean"))
            .groupBy(*keys).applyInPandas(estimate, schema))
