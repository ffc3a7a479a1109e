"""Model jobs: fitting, tuning, forecasting, backtesting and the daily run.

All of them fit the production model: 50 members of 1000 rounds. `members` and
`rounds` are arguments for trying things out.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.config import BAGGING_MEMBERS, DEFAULT_AS_OF, EARLY_STOPPING_PATIENCE
from pvforecast.functions.columns import encode_station
from pvforecast.ml import tuning
from pvforecast.ml.boosting import PRODUCTION, Ensemble, fit_ensemble, load_ensemble
from pvforecast.ml.early_stopping import baseline_rmse, fit_early_stopping
from pvforecast.ml.split import train_validation_split
from pvforecast.ml.trees import BoostingParams
from pvforecast.operators import datasets as dops
from pvforecast.operators import weather as wops
from pvforecast.operators.postprocess import postprocess_forecast
from pvforecast.plans.common import actuals, scoring, table, training
from pvforecast.schemas import GENERATION_FORECAST, WEATHER_VINTAGES
from pvforecast.sources.runs import RunStore
from pvforecast.sources.sinks import append_table, path_exists, read_parquet_if_exists
from pvforecast.sources.workspace import checkpoint_root, workspace

# Replayed days that run side by side. Each is a chain of short jobs.
REPLAYS_AT_ONCE = 6


def split_features(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Feature rows to fit on and the validation fifth, stored: several passes follow."""
    checkpoint_root(spark)
    rows = train_validation_split(dops.feature_matrix(training(spark, data_dir, as_of))).checkpoint()
    return rows.where(~F.col("is_validation")), rows.where(F.col("is_validation"))


def early_stopping_fit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       patience: int = EARLY_STOPPING_PATIENCE) -> DataFrame:
    """Rounds kept and run by early stopping, with validation and mean-predictor RMSE."""
    fitting, validation = split_features(spark, data_dir, as_of)
    es = fit_early_stopping(dops.cap_labels(fitting), validation, patience=patience)
    return spark.createDataFrame([(es.best_rounds, es.rounds_run, es.validation_rmse, baseline_rmse(fitting, validation))],
                                 "best_rounds int, rounds_run int, validation_rmse double, baseline_rmse double")


def fit_model(train: DataFrame, as_of: str, path: str, members: int = BAGGING_MEMBERS, params: BoostingParams = PRODUCTION,
              start: Ensemble | None = None, sampled: bool = True) -> Ensemble:
    """Fit the generation model on training rows and store it in the new folder `path`."""
    rows = dops.cap_labels(dops.feature_matrix(train)).checkpoint()
    return replace(fit_ensemble(rows, params, members, start=start, sampled=sampled), as_of=as_of).store(path)


def _scored(model: Ensemble, score: DataFrame) -> DataFrame:
    return model.predict(score.withColumn("station_code", encode_station("gtp")))


def fit_boosted_trees(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, rounds: int = PRODUCTION.rounds) -> DataFrame:
    """One regressor on all feature rows; a prediction for every scoring row."""
    path = workspace(spark, "models/single", fresh=True)
    model = fit_model(training(spark, data_dir, as_of), as_of, path, 1, replace(PRODUCTION, rounds=rounds), sampled=False)
    return _scored(model, scoring(spark, data_dir, as_of)).select("gtp", "datetime_msc", "prediction")


def fit_bagged_ensemble(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, members: int = BAGGING_MEMBERS,
                        rounds: int = PRODUCTION.rounds) -> DataFrame:
    """Mean, least and greatest prediction of 50 bootstrap members for every scoring row."""
    path = workspace(spark, "models/bagged", fresh=True)
    model = fit_model(training(spark, data_dir, as_of), as_of, path, members, replace(PRODUCTION, rounds=rounds))
    return _scored(model, scoring(spark, data_dir, as_of)).select(
        "gtp", "datetime_msc", "prediction", "member_min", "member_max")


def resumed_fit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, members: int = BAGGING_MEMBERS,
                rounds: int = PRODUCTION.rounds, stop_after: int = 400) -> DataFrame:
    """Stop the fit of the ensemble after some rounds, store it, load it and run the missing rounds only.

    Returns what the unfinished and the finished ensemble predict for every scoring row.
    """
    path = workspace(spark, "models/resumed", fresh=True)
    train, score = training(spark, data_dir, as_of).checkpoint(), scoring(spark, data_dir, as_of).checkpoint()
    fit_model(train, as_of, f"{path}/unfinished", members, replace(PRODUCTION, rounds=stop_after))
    unfinished = load_ensemble(spark, f"{path}/unfinished")
    model = fit_model(train, as_of, f"{path}/finished", members, replace(PRODUCTION, rounds=rounds), start=unfinished)
    early = _scored(unfinished, score).select("gtp", "datetime_msc", F.col("prediction").alias("early_prediction"))
    return early.join(_scored(model, score).select("gtp", "datetime_msc", "prediction"), ["gtp", "datetime_msc"])


# --- forecasts ---------------------------------------------------------------------


def forecast_generation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run_dir: str | None = None,
                        members: int = BAGGING_MEMBERS, rounds: int = PRODUCTION.rounds) -> DataFrame:
    """Fit, predict and post-process 49 hours per station; add the rows to the forecasts kept in `run_dir`."""
    store = RunStore(spark, run_dir or workspace(spark, "forecast_generation", fresh=True))
    if as_of not in store.finished():
        folder = store.new_folder()
        train = training(spark, data_dir, as_of).checkpoint()
        model = fit_model(train, as_of, f"{folder}/model", members, replace(PRODUCTION, rounds=rounds))
        rows = postprocess_forecast(_scored(model, scoring(spark, data_dir, as_of)), train, as_of)
        append_table(rows, f"{folder}/generation_forecast")
        store.finish(as_of, folder)
    return _forecasts_of(store, as_of)


def _forecasts_of(store: RunStore, as_of: str) -> DataFrame:
    return store.read("generation_forecast", GENERATION_FORECAST).where(F.col("load_time") == F.lit(as_of).cast("timestamp_ntz"))


def forecast_from_model(spark: SparkSession, data_dir: str, as_of: str, path: str, replay: bool = False) -> DataFrame:
    """Forecast rows as of `as_of` by the model stored at `path`, whose age they tell as `model_time`. Nothing is fitted."""
    model = load_ensemble(spark, path)
    train = training(spark, data_dir, as_of, replay=replay)
    rows = postprocess_forecast(_scored(model, scoring(spark, data_dir, as_of)), train, as_of)
    return rows.withColumn("model_time", F.lit(model.as_of).cast("timestamp_ntz"))


def forecast_with_stored_model(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, members: int = BAGGING_MEMBERS,
                               rounds: int = PRODUCTION.rounds) -> DataFrame:
    """Fit and store the model as of the day before, then forecast with it."""
    store = RunStore(spark, workspace(spark, "forecast_with_stored_model", fresh=True))
    folder = store.new_folder()
    before = str(datetime.fromisoformat(as_of) - timedelta(days=1))
    fit_model(training(spark, data_dir, before, replay=True), before, f"{folder}/model", members, replace(PRODUCTION, rounds=rounds))
    rows = forecast_from_model(spark, data_dir, as_of, f"{folder}/model")
    append_table(rows, f"{folder}/generation_forecast")
    store.finish(as_of, folder)
    return spark.read.schema(rows.schema).parquet(f"{folder}/generation_forecast")


_USED = "gtp string, dt timestamp_ntz, load_time timestamp_ntz, weather_loadtime timestamp_ntz"
_INGESTED = "payload_id bigint"


def daily_forecast_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run_dir: str | None = None,
                       members: int = BAGGING_MEMBERS, rounds: int = PRODUCTION.rounds) -> DataFrame:
    """The daily run: ingest new responses, extend the archive, rebuild both datasets, forecast, store.

    `run_dir` keeps what the runs add to the archive and to the forecasts, so that
    the next day's run builds on it. A run's rows become visible when it is
    complete. Calling a stopped run again completes it, and calling a complete one
    again changes nothing. Responses that an earlier run ingested are passed over.
    """
    store = RunStore(spark, run_dir or workspace(spark, "daily_forecast_run", fresh=True))
    if as_of not in store.finished():
        folder = store.new_folder()
        payloads = table(spark, data_dir, "weather_payloads").where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz")).join(
            store.read("payloads", _INGESTED), "payload_id", "left_anti").checkpoint()
        payloads.select("payload_id").write.parquet(f"{folder}/payloads")
        wops.payload_quarantine(payloads).write.parquet(f"{folder}/payload_quarantine")
        append_table(wops.ingest_rows(payloads, as_of), f"{folder}/weather_vintages")
        weather = table(spark, data_dir, "weather_vintages").unionByName(store.read("weather_vintages", WEATHER_VINTAGES, folder))
        train, score = training(spark, data_dir, as_of, weather).checkpoint(), scoring(spark, data_dir, as_of, weather).checkpoint()
        model = fit_model(train, as_of, f"{folder}/model", members, replace(PRODUCTION, rounds=rounds))
        append_table(postprocess_forecast(_scored(model, score), train, as_of), f"{folder}/generation_forecast")
        used = score.select("gtp", F.col("datetime_msc").alias("dt"), F.lit(as_of).cast("timestamp_ntz").alias("load_time"),
                            F.col("loadtime").alias("weather_loadtime"))
        used.write.parquet(f"{folder}/weather_used")
        store.finish(as_of, folder)
    return _forecasts_of(store, as_of)


def consecutive_daily_runs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, run_dir: str | None = None,
                           members: int = BAGGING_MEMBERS, rounds: int = PRODUCTION.rounds) -> DataFrame:
    """The daily run on two days over one kept archive, with the download that each forecast row was made from.

    All responses belong to the first day. The second run gets none and forecasts
    from what the first one left in the archive.
    """
    run_dir = run_dir or workspace(spark, "consecutive_daily_runs", fresh=True)
    days = [as_of, str(datetime.fromisoformat(as_of) + timedelta(days=1))]
    forecasts = reduce(DataFrame.unionByName, [daily_forecast_run(spark, data_dir, day, run_dir, members, rounds) for day in days])
    used = RunStore(spark, run_dir).read("weather_used", _USED)
    return forecasts.join(used, ["gtp", "dt", "load_time"], "left").select(
        "load_time", "gtp", "dt", "id_foreca", "value", "weather_loadtime")


# --- tuning ------------------------------------------------------------------------


def _fingerprint(rows: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal for equal data, whatever the folder is called."""
    hashed = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    return tuple(map(str, rows.agg(F.count(F.lit(1)), F.sum(hashed)).first()))


def tuning_trials(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, n_trials: int = 1000,
                  timeout: float = 90.0) -> DataFrame:
    """The trials of a search on the data at `as_of`, kept under the checkpoint folder for these very rows.

    Each trial may run 1000 rounds and ends after 200 without gain. `timeout` is in
    seconds; a search for production settings takes an hour.
    """
    fitting, validation = split_features(spark, data_dir, as_of)
    key = hashlib.sha1(repr((_fingerprint(fitting), _fingerprint(validation), n_trials, timeout)).encode()).hexdigest()[:16]
    path = f"{workspace(spark, 'tuning')}/{key}"
    if not path_exists(spark, path):
        trials = tuning.search_hyperparameters(spark, dops.cap_labels(fitting), validation, n_trials=n_trials, timeout=timeout)
        trials.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(tuning.TRIAL_SCHEMA).parquet(path)


def tune_model(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every trial of the search, with the best one flagged and the importance of each searched parameter."""
    trials = tuning_trials(spark, data_dir, as_of)
    best = tuning.best_trial(trials).select("trial", F.lit(True).alias("is_best"))
    ranked = tuning.parameter_importance(trials).collect()  # one row for each searched parameter
    importances = F.create_map(*(F.lit(x) for r in ranked for x in (r["parameter"], r["importance"])))
    return trials.join(best, "trial", "left").withColumns(
        {"is_best": F.coalesce("is_best", F.lit(False)), "importances": importances})


def best_trial(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The best trial, its parameters and the number of trials run."""
    return tuning.best_trial(tuning_trials(spark, data_dir, as_of))


def parameter_importance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Searched parameters ranked by the share of the scores' variance that each explains by itself."""
    return tuning.parameter_importance(tuning_trials(spark, data_dir, as_of))


# --- backtest ----------------------------------------------------------------------


def forecast_backtest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30, refit_days: int = 10,
                      members: int = BAGGING_MEMBERS, rounds: int = PRODUCTION.rounds) -> DataFrame:
    """Replay the daily forecast at 09:00 of each of the last `days` days and join metered output.

    Each replay sees only downloads and readings up to its moment. The model is
    fitted anew every `refit_days` days and stored in between. Returns one row per
    replayed forecast hour: run_date, gtp, dt, value, fact, error. Days before the
    first training rows have none.
    """
    path = workspace(spark, "forecast_backtest", fresh=True)
    start = datetime.fromisoformat(as_of).replace(hour=9, minute=0, second=0) - timedelta(days=days)
    moments = [str(start + timedelta(days=k)) for k in range(days)]

    def fit(moment: str) -> str | None:
        train = training(spark, data_dir, moment, replay=True).checkpoint()
        if dops.drop_zero_labels(train).isEmpty():
            return None
        folder = f"{path}/models/day={moment[:10]}"
        fit_model(train, moment, folder, members, replace(PRODUCTION, rounds=rounds))
        return folder

    # Side by side, so that no core waits for the last members of one model.
    with ThreadPoolExecutor(max_workers=REPLAYS_AT_ONCE) as pool:
        refits = moments[::refit_days]
        fitted = {moment: folder for moment, folder in zip(refits, pool.map(fit, refits), strict=True) if folder}

    def replay(moment: str) -> None:
        latest = max((m for m in fitted if m <= moment), default=None)
        if latest:
            forecast_from_model(spark, data_dir, moment, fitted[latest], replay=True).write.parquet(f"{path}/forecasts/day={moment[:10]}")

    with ThreadPoolExecutor(max_workers=REPLAYS_AT_ONCE) as pool:
        list(pool.map(replay, moments))
    replayed = read_parquet_if_exists(spark, f"{path}/forecasts", GENERATION_FORECAST)
    return replayed.join(actuals(spark, data_dir, as_of).select("gtp", "dt", "fact"), ["gtp", "dt"], "left").select(
        F.to_date("load_time").alias("run_date"), "gtp", "dt", "value", "fact", (F.col("value") - F.col("fact")).alias("error"))
