"""The archive kept by station: nothing lost, nothing shuffled, and appends that survive a stop."""

import pytest
from pyspark.sql import functions as F
from pvforecast.operators.weather import ingest_rows
from pvforecast.plans.common import training
from pvforecast.sources import station_archive
from pvforecast.sources.station_archive import StationArchive, joins_by_station
from pvforecast.sources.tables import nan_as_null, read_table


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_files_hold_whole_stations_in_time_order(spark, small_dir, scratch):
    archive = StationArchive(spark, scratch, buckets=3)
    rows = read_table(spark, small_dir, "weather_vintages", raw=True)
    archive.append(rows.where("day(loadtime) % 2 = 0"), "even days")
    archive.append(rows.where("day(loadtime) % 2 = 1"), "odd days")
    stored = spark.read.parquet(f"{scratch}/rows").select("gtp", "datetime_msc", "load", F.input_file_name().alias("file"))
    assert stored.groupBy("gtp", "load").agg(F.count_distinct("file").alias("files")).where("files > 1").isEmpty()
    for file in [r["file"] for r in stored.select("file").distinct().collect()]:
        keys = [(r["gtp"], r["datetime_msc"]) for r in spark.read.parquet(file).coalesce(1).select("gtp", "datetime_msc").collect()]
        assert keys == sorted(keys)


def test_training_set_reads_the_archive_without_a_shuffle(spark, small_dir, scratch):
    archive = StationArchive(spark, scratch, buckets=4)
    archive.append(read_table(spark, small_dir, "weather_vintages", raw=True), "all")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for an archive too large to broadcast
    try:
        with joins_by_station(spark):
            plan = plan_of(training(spark, small_dir, weather=nan_as_null(archive.read())))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # in the printed tree, what a node reads stands below it and further right
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    depth, above = lines[at].index("FileScan"), []
    for line in reversed(lines[:at]):
        start = len(line) - len(line.lstrip(" :+-*"))
        if start < depth:
            above.append(line.strip(" :+-"))
            depth = start
    assert any("Window" in line for line in above) and any("SortMergeJoin" in line for line in above)
    assert not [line for line in above if "Exchange" in line]


def test_a_stopped_append_leaves_nothing_and_can_be_repeated(spark, small_dir, scratch, monkeypatch):
    rows = read_table(spark, small_dir, "weather_vintages", raw=True)
    archive = StationArchive(spark, scratch, buckets=2)

    class Stopping:
        """A session that fails when the append is about to be logged."""

        def __getattr__(self, name):
            if name == "createDataFrame":
                raise KeyboardInterrupt
            return getattr(spark, name)

    with monkeypatch.context() as patch:
        patch.setattr(station_archive, "read_parquet_if_exists", lambda _, *rest: spark.createDataFrame([], rest[-1]))
        patch.setattr(archive, "spark", Stopping())
        with pytest.raises(KeyboardInterrupt):
            archive.append(rows, "day one")
    assert archive.read().isEmpty() and spark.table(archive.name).count() == rows.count()
    spark.sql(f"DROP TABLE {archive.name}")  # as in a new session, which knows the folder only
    again = StationArchive(spark, scratch, buckets=7)
    assert again.buckets == 2
    again.append(rows, "day one")
    assert same_rows(again.read(), rows)
