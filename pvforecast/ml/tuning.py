"""Hyperparameter search for the boosted-tree model.

Trials run side by side, each an early-stopped fit in a task of its own, scored
on the validation rows. The next ones are proposed from the results so far, and
trials that fall behind are given up early. The trials are a table.
"""

from __future__ import annotations

import math
import time
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvforecast.config import EARLY_STOPPING_PATIENCE, TUNING_TIMEOUT_SECONDS, TUNING_TRIALS
from pvforecast.ml.boosting import fit_rounds, no_trees
from pvforecast.ml.early_stopping import split_rows
from pvforecast.ml.parzen import Parameter, propose
from pvforecast.ml.trees import BoostingParams, grow_tree, poisson_weights

# The searched ranges. The share of rows and the temperature each exist with one way of weighing rows only.
SPACE = (
    Parameter("loss", choices=("squared", "absolute")),
    Parameter("learning_rate", low=1e-5, high=1.0, log=True),
    Parameter("max_depth", low=1, high=10, whole=True),
    Parameter("feature_fraction", low=0.01, high=0.1),
    Parameter("min_rows_per_leaf", low=2, high=20, whole=True),
    Parameter("l2", low=0.01, high=1.0, log=True),
    Parameter("bootstrap", choices=("none", "bernoulli", "bayesian")),
    Parameter("subsample", low=0.1, high=1.0, when=("bootstrap", "bernoulli")),
    Parameter("bagging_temperature", low=0.0, high=10.0, when=("bootstrap", "bayesian")),
)
_RESULTS = ("trial", "score", "train_score", "best_rounds", "rounds_run", "given_up", "seconds")
# A trial may be given up from this round on, once so many others are done.
GIVE_UP_ROUND = 20
GIVE_UP_TRIALS = 8

TRIAL_SCHEMA = T.StructType(
    [T.StructField("trial", T.IntegerType()), T.StructField("score", T.DoubleType()),
     T.StructField("train_score", T.DoubleType()), T.StructField("best_rounds", T.IntegerType()),
     T.StructField("rounds_run", T.IntegerType()), T.StructField("given_up", T.BooleanType()), T.StructField("seconds", T.DoubleType())]
    + [T.StructField(p.name, T.StringType() if p.choices else T.DoubleType()) for p in SPACE])


def to_boosting_params(values: dict, rounds: int, seed: int) -> BoostingParams:
    whole = {p.name for p in SPACE if p.whole}
    return BoostingParams(rounds=rounds, seed=seed, **{k: int(v) if k in whole else v for k, v in values.items()})


def _ceiling(curves: list[np.ndarray]) -> list[float] | None:
    """The middle of what earlier trials had reached by each round, open for the first rounds."""
    if len(curves) < GIVE_UP_TRIALS:
        return None
    longest = max(map(len, curves))
    reached = [np.append(c := np.minimum.accumulate(curve), np.full(longest - len(c), c[-1])) for curve in curves]
    middle = np.median(reached, axis=0)
    middle[:GIVE_UP_ROUND] = np.inf
    return [math.inf, *middle.tolist()]


def search_hyperparameters(
    spark: SparkSession,
    fitting: DataFrame,
    validation: DataFrame,
    space: tuple[Parameter, ...] = SPACE,
    n_trials: int = TUNING_TRIALS,
    timeout: float = TUNING_TIMEOUT_SECONDS,
    seed: int = 118,
    patience: int = EARLY_STOPPING_PATIENCE,
    max_rounds: int = 1000,
    parallelism: int = 8,
) -> DataFrame:
    """Run trials until `n_trials` are done or `timeout` seconds have passed; one row per trial.

    `score` is R-squared on the validation rows at the best round, `train_score` the
    same on the fitting rows, to show overfitting. The first trial runs alone, so
    that any time budget gives a result. Trials that have begun are finished.
    """
    rng, started = np.random.default_rng(seed), time.monotonic()
    rows, bins = split_rows(fitting, validation)
    spread = {r["held"]: r["v"] for r in rows.groupBy("held").agg(F.var_pop("label").alias("v")).collect()}
    results, curves, done = [], [], []
    while len(results) < n_trials and (not results or time.monotonic() - started < timeout):
        count = min(parallelism if results else 1, n_trials - len(results))
        values = {len(results) + k: propose(space, done, rng) for k in range(count)}
        settings = {k: to_boosting_params(v, max_rounds, seed) for k, v in values.items()}
        began, ceiling = time.monotonic(), _ceiling(curves)
        trees = fit_rounds(rows, len(bins.features), settings, no_trees(spark), patience, sampled=False, ceiling=ceiling)
        errors = trees.where("turn > 0").select("member", "turn", "train_rmse", "validation_rmse").toPandas()
        seconds = time.monotonic() - began
        for trial, curve in errors.sort_values("turn").groupby("member"):
            error = curve.validation_rmse.to_numpy()
            best = int(error.argmin())
            score, train_score = (float(1 - e**2 / spread[held]) if spread.get(held) else None for e, held in (
                (error[best], True), (curve.train_rmse.iloc[best], False)))
            stopped = len(error) < max_rounds and len(error) - 1 - best < patience
            results.append((int(trial), score, train_score, best + 1, len(error), stopped, seconds,
                            *(values[trial].get(p.name) for p in SPACE)))
            done.append((values[trial], -math.inf if score is None else score))
            if not stopped:
                curves.append(error)
    return spark.createDataFrame(results, TRIAL_SCHEMA)


def best_trial(trials: DataFrame) -> DataFrame:
    """The highest-scoring trial (earliest on ties) with the number of trials run."""
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("trial"))
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return (
        trials.withColumn("n_trials", n)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def _levels(values: np.ndarray) -> np.ndarray:
    """Values as small numbers in their order, 0 where there is none; many different ones share numbers."""
    known = np.array([v is not None and v == v for v in values])
    different, place = np.unique(values[known], return_inverse=True)
    levels = np.zeros(len(values), np.uint8)
    levels[known] = 1 + place * min(len(different), 62) // max(len(different), 1)
    return levels


def parameter_importance(trials: DataFrame, trees: int = 64, points: int = 500, seed: int = 118) -> DataFrame:
    """Share of the variance of scores that each parameter explains by itself: parameter, importance, rank.

    A forest learns the score from the parameters. A parameter's share is the
    variance of the forest's mean prediction as that parameter alone changes, over
    the variance of all predictions. Shares add up to less than 1 where parameters
    work together. A table of trials is as small as the budget of its search, so
    this runs on the driver.
    """
    names = [c for c in trials.columns if c not in _RESULTS]
    table = trials.where(F.col("score").isNotNull()).orderBy("trial").toPandas()
    score, rng = table.score.to_numpy(float), np.random.default_rng(seed)
    importance = dict.fromkeys(names, 0.0)
    if len(table) > 1 and score.std() > 0:
        x = np.stack([_levels(table[c].to_numpy(object)) for c in names], axis=1)
        score = (score - score.mean()) / score.std()
        params = BoostingParams(learning_rate=1.0, max_depth=8, feature_fraction=0.5, min_rows_per_leaf=max(1, len(table) // 30), seed=seed)
        keys = np.arange(len(table))
        forest = [grow_tree(x, score, poisson_weights(keys, seed, k), params, k, 1)[0] for k in range(trees)]

        def predict(rows: np.ndarray) -> np.ndarray:
            return np.mean([t.value[t.leaves_of(rows)] for t in forest], axis=0, dtype=float)

        around = np.stack([rng.choice(x[:, f], points) for f in range(len(names))], axis=1)
        total = predict(around).var()
        for f, name in enumerate(names):
            levels, place = np.unique(around[:, f], return_inverse=True)
            means = []
            for level in levels:
                changed = around.copy()
                changed[:, f] = level
                means.append(predict(changed).mean())
            importance[name] = round(float(np.array(means)[place].var() / total), 9) if total > 0 else 0.0
    ranked = sorted(importance.items(), key=lambda p: (-p[1], p[0]))
    return trials.sparkSession.createDataFrame(
        [(name, share, rank) for rank, (name, share) in enumerate(ranked, 1)], "parameter string, importance double, rank int")
