"""Jobs that write must survive stops: no lost and no repeated rows."""

import os
import shutil
from pvforecast.operators.weather import ingest_rows
from pvforecast.operators.datasets import scoring_set
from pvforecast.plans.meters import build_actuals
from pvforecast.schemas import POINT_MAINS
from pvforecast.sources.tables import read_table
from pvforecast.streaming import jobs


def test_streaming_actuals_resume_from_checkpoint(spark, small_dir, scratch):
    readings = read_table(spark, small_dir, "point_mains")
    src = f"{scratch}/src"
    os.makedirs(src)
    for name in ("points", "point_params"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{src}/{name}.parquet")
    # the readings arrive in two files; the second holds later-arriving and repeated rows
    part_a, part_b = readings.randomSplit([0.6, 0.4], seed=7)
    part_a.coalesce(1).write.parquet(f"{scratch}/a")
    part_b.unionByName(readings.limit(500)).coalesce(1).write.parquet(f"{scratch}/b")
    os.makedirs(f"{src}/point_mains.parquet")
    shutil.copytree(f"{scratch}/a", f"{src}/point_mains.parquet.bak")  # a neighbour that is no part of the table
    out = f"{scratch}/out"

    def land(folder, name):
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        shutil.copy(f"{folder}/{part}", f"{src}/point_mains.parquet/{name}.parquet")

    land(f"{scratch}/a", "a")
    jobs.stream_hourly_actuals(spark, src, out)
    jobs.fold_changelog(spark, f"{out}/changelog", ("gtp", "hour_start"))
    land(f"{scratch}/b", "b")
    got = jobs.stream_hourly_actuals(spark, src, out)
    everything = spark.read.schema(POINT_MAINS).parquet(f"{src}/point_mains.parquet")
    everything.write.parquet(f"{scratch}/all/point_mains.parquet")
    for name in ("points", "point_params"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{scratch}/all/{name}.parquet")
    expected = build_actuals(spark, f"{scratch}/all")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
