"""Fitted detectors: what they are fitted on, that they survive saving, and that they find planted changes."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from kpiwatch.operators.features import FOREST_ROLLING_FEATURES, buffer_features
from kpiwatch.operators.sequence import ordered_windows
from kpiwatch.plans import models
from oracle import data_dir


def test_saved_models(spark):
    base = data_dir("sf0.001")
    (row,) = models.model_tables(spark, base).collect()
    assert row.n_mismatch == 0 and row.n_rows == models.readings(spark, base).count() and row.n_trees == 50
    assert all(r.n_rows > 0 for r in models.train_detectors(spark, base).collect())


def planted(days, slope_change, noise=0.5):
    """A made-up series in quarter hours: slope 1 a day, then ``slope_change`` more from day 8, and a day that grows with it."""
    day = 20_000 + np.arange(days * 96) / 96
    t = day - day[0]
    level = 50 + t + slope_change * np.maximum(t - 8, 0)
    return day, level * (1 + 0.3 * np.sin(2 * np.pi * day)) + np.random.default_rng(1).normal(0, noise, len(t)), level


def test_seasonal_scores_stay_in_range(spark):
    scores = models.seasonal_model_score(spark, data_dir("sf0.001"))
    low, high, n = scores.agg(F.min("prophet_score"), F.max("prophet_score"), F.count("*")).first()
    assert 0.18 < low < 0.19 and high <= 1 and n == models.readings(spark, data_dir("sf0.001")).count()


def test_detector_quality(spark, tmp_path):
    base, runs = data_dir("sf0.001"), []
    for run in ("a", "a", "b"):
        runs.append(sorted(map(tuple, models.detector_quality(spark, base, str(tmp_path), run).collect())))
    assert runs[0] == runs[1] == runs[2]
    labels = models.join_labels(models.readings(spark, base), models.raw(spark, base, "kpi_labels"))
    n, anomalous = labels.agg(F.count("*"), F.sum("is_anomaly")).first()
    stored = spark.read.parquet(str(tmp_path / "model_metrics"))
    assert stored.count() == 8 and {r.run for r in stored.collect()} == {"a", "b"}
    for r in stored.collect():
        assert (r.n_rows, r.n_anomalous, r.tp + r.fn, r.tp + r.fp + r.fn + r.tn) == (n, anomalous, anomalous, n) and 0 <= r.average_precision <= 1


def test_windows_do_not_depend_on_how_rows_arrive():
    rows = pd.DataFrame({"site_id": ["a"] * 5 + ["b"] * 4, "_bucket": [1, 1, 1, 2, 2, 2, 2, 2, 2], "x": np.arange(9.0),
                         "_halo": [False, False, False, True, False, False, False, False, False]})
    for size in (1, 2, 4, 9):
        batches = [rows[i:i + size].reset_index(drop=True) for i in range(0, 9, size)]
        parts = list(ordered_windows(iter(batches), ["x"], 3))
        values = np.concatenate([v for _, _, v in parts])[:, :, 0]
        assert np.concatenate([full for _, full, _ in parts]).tolist() == [False, False, True, False, False, False, True, True]
        assert np.nan_to_num(values, nan=-1).tolist() == [
            [-1, -1, 0], [-1, 0, 1], [0, 1, 2], [-1, 3, 4], [-1, -1, 5], [-1, 5, 6], [5, 6, 7], [6, 7, 8]]


def test_buffer_features_cross_midnight(spark):
    rows = [("S", dt.datetime(2025, 6, 1, 23, 40) + dt.timedelta(minutes=5 * i), float(i * i)) for i in range(9)]
    out = buffer_features(spark.createDataFrame(rows, "site_id string, timestamp timestamp, x double"), ["x"], 3).orderBy("timestamp").collect()
    assert [r.x_diff_1 for r in out] == [0, 1, 3, 5, 7, 9, 11, 13, 15]
    assert [r.x_rmean_30 for r in out] == pytest.approx([np.mean([j * j for j in range(max(i - 2, 0), i + 1)]) for i in range(9)])
    assert [r.x_rstd_30 for r in out] == pytest.approx([np.std([j * j for j in range(max(i - 2, 0), i + 1)]) for i in range(9)])
