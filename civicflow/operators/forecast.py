"""Forecasts of each borough's daily complaints from past volume, the calendar and the weather."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import ship_package

#: Days after which a past day counts half as much, so that forecasts start from the recent level.
HALF_LIFE = 60
#: Usual size of the effects of weekdays and weather, as a share of the level.  The fewer complaints a day has, the
#: less surely its history shows them, and the more they are held back.
EFFECT = 0.1
FEATURES = 11


def _features(days: pd.DataFrame) -> np.ndarray:
    """Weekday, season and weather of each day, all near 0 on an ordinary day; missing weather is ordinary."""
    date = pd.to_datetime(days["date"])
    season = 2 * np.pi * date.dt.dayofyear / 365.25
    warmth, rain = (days[name].astype(float) for name in ("temp_max_c", "precipitation_mm"))
    heat, cold = (warmth - 25).clip(0) / 10, (10 - warmth).clip(0) / 10
    columns = [date.dt.weekday == day for day in range(7)] + [np.cos(season), heat, cold, np.log1p(rain.clip(0)) / 3]
    return np.column_stack([pd.Series(column, index=days.index).astype(float).fillna(0) for column in columns])


def fit_and_forecast(days: pd.DataFrame, first: dt.date) -> np.ndarray:
    """Expected counts of all ``days`` by a regression on those before ``first``, recent ones weighing more."""
    features, known = _features(days), (pd.to_datetime(days["date"]) < pd.Timestamp(first)).to_numpy()
    age = (pd.Timestamp(first) - pd.to_datetime(days["date"])).dt.days.to_numpy()[known]
    weight, counts = 0.5 ** (age / HALF_LIFE), days["actual"].to_numpy(dtype=float)[known]
    level = np.average(counts, weights=weight)
    if level == 0:
        return np.zeros(len(days))
    usual = np.average(features[known], axis=0, weights=weight)
    apart = features - usual
    squares = (apart[known] * weight[:, None]).T @ apart[known] + np.eye(FEATURES) / (EFFECT**2 * level)
    effects = np.linalg.solve(squares, (apart[known] * weight[:, None]).T @ (counts / level - 1))
    return level * np.clip(1 + apart @ effects, 0, 3)


def forecast_daily_volume(staged: DataFrame, weather: DataFrame, first: dt.date, days: int, since: dt.date) -> DataFrame:
    """``borough, date, actual, baseline, forecast`` for ``days`` days from ``first`` on.

    Each borough's model learns from its daily counts between ``since`` and ``first``, days without complaints
    included; ``baseline`` is their mean.  The weather of the forecast days stands in for a weather forecast.
    Complaints are counted on Spark first, so a model reads one row per day.
    """
    ship_package(staged.sparkSession)
    last = first + dt.timedelta(days=days - 1)
    counts = (staged.filter(F.col("complaint_date").between(F.lit(since), F.lit(last)))
              .groupBy("borough", F.col("complaint_date").alias("date")).agg(F.count(F.lit(1)).alias("actual")))
    calendar = (counts.filter(F.col("date") < F.lit(first)).select("borough").distinct()
                .withColumn("date", F.explode(F.sequence(F.lit(since), F.lit(last)))))
    readings = weather.select("borough", F.col("obs_date").alias("date"), F.col("temp_max_c").cast("double"),
                              F.col("precipitation_mm").cast("double"))
    series = calendar.join(counts, ["borough", "date"], "left").join(readings, ["borough", "date"], "left").fillna(0, ["actual"])

    def model(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date", ignore_index=True)
        ahead = pd.to_datetime(frame["date"]) >= pd.Timestamp(first)
        frame = frame.assign(forecast=fit_and_forecast(frame, first), baseline=frame["actual"][~ahead].mean())
        return frame.loc[ahead, ["borough", "date", "actual", "baseline", "forecast"]]

    return series.groupBy("borough").applyInPandas(model, "borough string, date date, actual long, baseline double, forecast double")
