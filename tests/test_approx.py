"""Approximate jobs against brute-force answers."""

import math

from pyspark.sql import functions as F

from pvforecast.plans import meters
from pvforecast.plans.common import table


def test_heavy_meters(spark, odd_dir):
    readings = table(spark, odd_dir, "point_mains")
    n = readings.count()
    exact = {r["ID_PP"]: r["count"] for r in readings.groupBy("ID_PP").count().collect()}
    got = {r["ID_PP"]: r["rows"] for r in meters.heavy_meters_approx(spark, odd_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_distinct_points_per_day(spark, odd_dir):
    readings = table(spark, odd_dir, "point_mains")
    exact = {r["day"]: (r["n"], r["k"]) for r in readings.groupBy(F.to_date("DT").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ID_PP").alias("k")).collect()}
    got = meters.distinct_points_per_day_approx(spark, odd_dir).collect()
    assert len(got) == len(exact)
    within5 = sum(abs(r["points"] - exact[r["day"]][1]) <= 0.05 * exact[r["day"]][1] for r in got)
    assert within5 >= 0.95 * len(got)
    assert all(r["readings"] == exact[r["day"]][0] for r in got)
    assert all(abs(r["points"] - exact[r["day"]][1]) <= 0.1 * exact[r["day"]][1] for r in got)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_meter_spikes_against_exact_medians(spark, odd_dir):
    readings = table(spark, odd_dir, "point_mains").where("Val > 0").toPandas()
    median = readings.groupby("ID_PP")["Val"].median()
    readings["ratio"] = readings["Val"] / readings["ID_PP"].map(median)
    got = meters.meter_spikes(spark, odd_dir).toPandas()
    flagged = set(zip(got["ID_PP"], got["DT"], got["Val"]))
    certain = readings[readings["ratio"] > 1000]
    assert all((r.ID_PP, r.DT, r.Val) in flagged for r in certain.itertuples())
    assert (got["Val"] > 10 * got["ID_PP"].map(median)).all()
