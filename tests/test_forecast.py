"""Forecasts: the fit against numpy, and held-out accuracy on the last week."""

import datetime as dt
import os

import numpy as np
import pytest

from growthkit.plans import forecast as FC
from growthkit.plans import history as H
from growthkit.sources import tables as T


@pytest.fixture(scope="module")
def sf(spark, data_dir):
    d = os.path.join(data_dir, "sf0.1")
    return T.users(spark, d), T.meta_snapshots(spark, d)


def test_download_fit_matches_numpy(spark):
    t0 = dt.date(2024, 1, 1)
    ys = [100, 110, 125, 130, 150, 155]
    rows = [("APP_DOWNLOADS", f'{{"A":"{y}"}}', dt.datetime(2024, 1, 1 + i, 6, tzinfo=dt.timezone.utc))
            for i, y in enumerate(ys)]
    snaps = spark.createDataFrame(rows, "meta_name string, meta_value string, modified_at timestamp")
    as_of = t0 + dt.timedelta(days=len(ys) - 1)
    out = {r["day"]: r["forecast"] for r in FC.download_forecast(snaps, as_of, horizon=3).collect()}
    x = np.arange(len(ys)) - (len(ys) - 1)
    b, a = np.polyfit(x, ys, 1, w=np.sqrt(2.0 ** (x / 5)))
    for k in (1, 2, 3):
        assert out[as_of + dt.timedelta(days=k)] == round(a + b * k)


def test_download_forecast_held_out(sf):
    _, snaps = sf
    cut = dt.date(2024, 1, 24)
    fc = {(r["label"], r["day"]): r["forecast"] for r in FC.download_forecast(snaps, cut, horizon=7).collect()}
    actual = {(r["label"], r["day"]): r["current_value"] for r in
              H.download_growth_history(snaps, cut + dt.timedelta(days=1), cut + dt.timedelta(days=7)).collect()
              if r["current_value"]}
    errors = [abs(fc[k] - v) / v for k, v in actual.items() if k in fc]
    assert errors and np.median(errors) < 0.02


def test_registration_forecast_shape_and_held_out(sf):
    users, _ = sf
    cut = dt.date(2024, 1, 17)
    fc = FC.registration_forecast(users, cut, horizon=14).collect()
    assert {r["label"] for r in fc} == {"BBNL", "BSNL"} and len(fc) == 28
    assert all(r["lower"] <= r["forecast"] <= r["upper"] and r["forecast"] >= 0 for r in fc)
    actual = {(r["label"], r["day"]): r["current_value"] for r in
              H.registration_growth_history(users, cut + dt.timedelta(days=1), cut + dt.timedelta(days=14))
              .collect()}
    model_err = np.mean([abs(r["forecast"] - actual[(r["label"], r["day"])]) for r in fc])
    # Baseline: the mean of the fitted window, flat.
    past = FC.daily_registration_counts(users, cut - dt.timedelta(days=55), cut).groupBy("label").avg("v").collect()
    flat = {r["label"]: r["avg(v)"] for r in past}
    flat_err = np.mean([abs(flat[r["label"]] - actual[(r["label"], r["day"])]) for r in fc])
    assert model_err <= flat_err * 1.25


def test_counts_of_ten_billion(spark):
    rows = [("APP_DOWNLOADS", f'{{"A":"{10_000_000_000 + 1_000_000 * i}"}}', dt.datetime(2024, 1, 1 + i, 6))
            for i in range(6)]
    snaps = spark.createDataFrame(rows, "meta_name string, meta_value string, modified_at timestamp")
    assert FC.download_forecast(snaps, dt.date(2024, 1, 6), horizon=1).first()["forecast"] == 10_006_000_000
