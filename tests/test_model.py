"""Model laws on the small tables, with few rounds and members to keep the test short."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvforecast.ml import parzen, tuning
from pvforecast.operators.datasets import cap_labels, feature_matrix
from pvforecast.plans import model


def _same(one, other):
    columns = ["gtp", "datetime_msc", "prediction", "member_min", "member_max"]
    return one.select(columns).exceptAll(other.select(columns)).count() == 0


def test_guided_search_beats_random_search():
    """A made-up objective with a condition: the best value needs the second kind and its own parameter."""
    space = (parzen.Parameter("a"), parzen.Parameter("b", low=1e-4, high=1, log=True), parzen.Parameter("kind", choices=("x", "y", "z")),
             parzen.Parameter("c", high=10, when=("kind", "y")), parzen.Parameter("unused"))

    def score(v):
        return (-4 * (v["a"] - 0.3) ** 2 - (np.log10(v["b"]) + 2) ** 2 / 2 - {"x": 1, "y": 0, "z": 2}[v["kind"]]
                - 0.05 * (v.get("c", 0) - 7) ** 2)

    def best(guided, seed):
        rng, trials = np.random.default_rng(seed), []
        for _ in range(60):
            values = parzen.propose(space, trials if guided else [], rng)
            assert ("c" in values) == (values["kind"] == "y")
            trials.append((values, score(values)))
        return max(s for _, s in trials)

    assert np.mean([best(True, k) for k in range(15)]) > np.mean([best(False, k) for k in range(15)]) / 2


def test_importance_finds_known_shares(spark):
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 300))
    rows = [(k, float(3 * x[k] + (y[k] > 0.5)), float(x[k]), "squared" if y[k] > 0.5 else "absolute", float(z[k])) for k in range(300)]
    trials = spark.createDataFrame(rows, "trial int, score double, learning_rate double, loss string, l2 double")
    got = {r["parameter"]: r["importance"] for r in tuning.parameter_importance(trials).collect()}
    assert got["learning_rate"] == pytest.approx(0.75, abs=0.08)
    assert got["loss"] == pytest.approx(0.25, abs=0.08)
    assert got["l2"] < 0.02


def test_importance_puts_equal_values_into_one_level(spark):
    trials = spark.createDataFrame(
        [(k, float(k % 2), 0.1 + k % 2, 3.0, 0.05, 5.0, 0.5, "squared") for k in range(8)],
        "trial int, score double, learning_rate double, depth double, feature_fraction double, "
        "min_rows_per_leaf double, subsample double, loss string")
    importance = {r["parameter"]: r["importance"] for r in tuning.parameter_importance(trials).collect()}
    assert importance.pop("learning_rate") == 1.0
    assert set(importance.values()) == {0.0}


def test_stored_selections_follow_the_data(spark):
    rows = spark.range(20).withColumn("label", F.col("id") * 1.5)
    assert model._fingerprint(rows) == model._fingerprint(rows.repartition(3))
    assert model._fingerprint(rows) != model._fingerprint(rows.withColumn("label", F.col("label") + (F.col("id") == 7).cast("int")))


def test_backtest_fits_its_models_side_by_side(spark, small_dir, monkeypatch):
    both, fit = threading.Barrier(2, timeout=120), model.fit_model

    def fit_with_the_other(*args, **settings):
        both.wait()
        return fit(*args, **settings)

    monkeypatch.setattr(model, "fit_model", fit_with_the_other)
    replayed = model.forecast_backtest(spark, small_dir, days=2, refit_days=1, members=1, rounds=1)
    assert replayed.select("run_date").distinct().count() == 2
