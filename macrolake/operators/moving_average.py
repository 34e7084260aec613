"""Explaining observed panels by the shocks of a linear model.

A model says how each column responds to each shock over the periods after it.  A column
is then a moving average of past shocks, plus noise:

    y[t, c] = sum over shocks s and h = 0 .. t - 1 of response[c, s, h] * e[t - h, s] + u[t, c]

with independent normal e and u.  Given what is observed of a panel, however incomplete,
the expected shocks are the solution of one least-squares problem, and they imply a value
for every column and period, observed or not.

A panel is bounded by its calendar (a few hundred periods), so panels are solved whole,
each in one task, and Spark spreads them by their keys.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ShockModel:
    """Responses by column, shock and horizon, with the spread of shocks and noise."""

    columns: list[str]
    shocks: list[str]
    responses: np.ndarray
    shock_sd: np.ndarray
    noise_sd: float = 0.01

    @classmethod
    def from_rows(cls, rows: pd.DataFrame, columns: list[str]) -> ShockModel:
        """The model of ``columns`` by one run's rows of column, shock, horizon, response and variance.

        Shocks without a variance don't count; absent responses are 0.
        """
        known = rows[rows["variance"].notna()]
        variances = known.groupby("shock")["variance"].first().sort_index()
        shocks = list(variances.index)
        responses = np.zeros((len(columns), len(shocks), int(known["horizon"].max() if len(known) else 0) + 1))
        known = known[known["column"].isin(columns)]
        responses[[columns.index(c) for c in known["column"]], [shocks.index(s) for s in known["shock"]],
                  known["horizon"].astype(int)] = known["response"]
        return cls(columns, shocks, responses, np.sqrt(variances.to_numpy(float)))

    def paths(self, periods: int) -> np.ndarray:
        """Effect on (period, column) of a unit shock in (period, shock), as four axes."""
        lag = np.subtract.outer(np.arange(periods), np.arange(periods))
        horizons = self.responses.shape[2]
        effect = np.where((lag >= 0) & (lag < horizons),
                          self.responses[:, :, np.clip(lag, 0, horizons - 1)], 0.0)
        return effect.transpose(2, 0, 3, 1)

    def expected_shocks(self, observed: np.ndarray) -> np.ndarray:
        """The shocks (period, shock) to expect given ``observed`` (period, column), NaN if absent."""
        effect, covariance, values = self._seen(observed)
        standard = effect.T @ np.linalg.solve(covariance, values)
        return standard.reshape(len(observed), -1) * self.shock_sd

    def _seen(self, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Effects of standard shocks on the observed values, these values' covariance, and them."""
        seen = ~np.isnan(observed)
        effect = (self.paths(len(observed))[seen] * self.shock_sd).reshape(
            np.count_nonzero(seen), len(observed) * len(self.shocks))
        return effect, effect @ effect.T + self.noise_sd ** 2 * np.eye(len(effect)), observed[seen]

    def log_likelihood(self, observed: np.ndarray) -> float:
        """Natural logarithm of the joint density of all observed values."""
        _, covariance, values = self._seen(observed)
        _, size = np.linalg.slogdet(2 * np.pi * covariance)
        return float(-(size + values @ np.linalg.solve(covariance, values)) / 2)

    def contributions(self, observed: np.ndarray) -> np.ndarray:
        """What each shock adds to each column: (period, column, shock)."""
        return np.einsum("tcrs,rs->tcs", self.paths(len(observed)), self.expected_shocks(observed))


def on_calendar(rows: pd.DataFrame, quarter_col: str, columns: list[str]) -> tuple[pd.PeriodIndex, np.ndarray]:
    """All quarters from the first to the last of ``rows``, and the values there, NaN if absent."""
    quarters = pd.PeriodIndex(pd.to_datetime(rows[quarter_col]), freq="Q")
    calendar = pd.period_range(quarters.min(), quarters.max(), freq="Q")
    observed = np.full((len(calendar), len(columns)), np.nan)
    observed[calendar.get_indexer(quarters)] = rows[columns].to_numpy(float)
    return calendar, observed


def explain_panels(panel: DataFrame, key: str, quarter_col: str, model: ShockModel) -> DataFrame:
    """Each panel's columns split into the contributions of the model's shocks.

    ``panel`` has a row for each ``key`` and quarter; quarters between its first and last
    that have no row count as unobserved.  Returns ``key``, ``quarter_col``,
    ``column_name``, ``shock``, ``contribution`` and ``fitted``, the sum over all shocks,
    for every one of these quarters and every column of the model.
    """
    schema = T.StructType([
        panel.schema[key], panel.schema[quarter_col], T.StructField("column_name", T.StringType()),
        T.StructField("shock", T.StringType()), T.StructField("contribution", T.DoubleType()),
        T.StructField("fitted", T.DoubleType())])
    columns, shocks = model.columns, model.shocks

    def explain(rows: pd.DataFrame) -> pd.DataFrame:
        calendar, observed = on_calendar(rows, quarter_col, columns)
        parts = model.contributions(observed)
        each = len(columns) * len(shocks)
        return pd.DataFrame({
            key: rows[key].iloc[0],
            quarter_col: np.repeat(calendar.to_timestamp().date, each),
            "column_name": np.tile(np.repeat(columns, len(shocks)), len(calendar)),
            "shock": np.tile(shocks, len(calendar) * len(columns)),
            "contribution": parts.ravel(),
            "fitted": np.repeat(parts.sum(axis=2).ravel(), len(shocks))})

    if not columns or not shocks:
        return panel.sparkSession.createDataFrame([], schema)
    return panel.select(key, quarter_col, *columns).groupBy(key).applyInPandas(explain, schema)


def forecast_panels(panel: DataFrame, keys: list[str], quarter_col: str, model: ShockModel,
                    horizons: int = 8) -> DataFrame:
    """What the model expects of each panel in the quarters after its last row.

    Columns are forecast as departures from their own mean, from all values of the panel.
    Returns ``keys``, ``quarter_col``, ``column_name``, ``horizon`` (in quarters, from 1),
    ``forecast`` and ``mean``, which is the forecast of who knows no model.  Columns without
    a value in the panel have no forecast.
    """
    schema = T.StructType([
        *[panel.schema[k] for k in keys], panel.schema[quarter_col],
        T.StructField("column_name", T.StringType()), T.StructField("horizon", T.IntegerType()),
        T.StructField("forecast", T.DoubleType()), T.StructField("mean", T.DoubleType())])
    columns = model.columns

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        calendar, observed = on_calendar(rows, quarter_col, columns)
        known = np.flatnonzero(~np.isnan(observed).all(axis=0))
        mean = np.full(len(columns), np.nan)
        mean[known] = np.nanmean(observed[:, known], axis=0)
        ahead = np.vstack([observed - mean, np.full((horizons, len(columns)), np.nan)])
        expected = (model.contributions(ahead).sum(axis=2)[-horizons:] + mean)[:, known]
        quarters = pd.period_range(calendar[-1] + 1, periods=horizons, freq="Q")
        return pd.DataFrame({
            **{k: rows[k].iloc[0] for k in keys},
            quarter_col: np.repeat(quarters.to_timestamp().date, len(known)),
            "column_name": np.tile(np.array(columns, object)[known], horizons),
            "horizon": np.repeat(np.arange(1, horizons + 1, dtype="int32"), len(known)),
            "forecast": expected.ravel(), "mean": np.tile(mean[known], horizons)})

    if not columns:
        return panel.sparkSession.createDataFrame([], schema)
    return panel.select(*keys, quarter_col, *columns).groupBy(*keys).applyInPandas(forecast, schema)
