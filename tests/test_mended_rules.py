"""Rules that restarts, odd inputs and plan sizes must not break. All payloads and curves are made up."""

import json
from datetime import datetime
from pvforecast.operators import meters
from pvforecast.sources.sinks import latest_version, read_latest, write_version
from pvforecast.sources.tables import time_ranges

AS_OF = "2026-03-15 09:00:00"


def payloads(spark, ids, offset=3.0):
    doc = {"days": [{"datetime": "2026-03-16", "sunrise": "06:00:00", "sunset": "18:00:00",
                     "hours": [{"datetime": f"{h:02d}:00:00", "temp": 1.0} for h in range(24)]}]}
    if offset is not None:
        doc["tzoffset"] = offset
    rows = [(i, "GVIE0001", datetime(2026, 3, 15, 7), 200, json.dumps(doc), None) for i in ids]
    return spark.createDataFrame(
        rows, "payload_id bigint, gtp string, fetched_at timestamp_ntz, status int, body string, error string")


def test_half_written_versions_stay_invisible(spark, scratch):
    root = f"{scratch}/table"
    first = write_version(spark.range(10), root)
    spark.range(3).write.parquet(f"{root}/version=99999999-stopped")
    assert latest_version(spark, root) == first
    assert read_latest(spark, root).count() == 10


def test_readings_are_summed_before_they_are_joined(spark):
    points = spark.createDataFrame([(1, "Генерация СЭС {GVIE0002}")], "ID_Point bigint, PointName string")
    params = spark.createDataFrame([(7, 1, 153)], "ID_PP bigint, ID_Point bigint, ID_Param int")
    readings = spark.createDataFrame(
        [(7, datetime(2026, 3, 1, 10, m), 100.0) for m in (5, 30, 45)], "ID_PP bigint, DT timestamp_ntz, Val double")
    plan = meters.build_actuals(points, params, readings, AS_OF)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Join") < text.rindex("Aggregate [ID_PP")
    assert [tuple(r) for r in plan.collect()] == [("GVIE0002", datetime(2026, 3, 1, 10, 5), 300.0)]


def test_clean_labels_resolve_spikes_resends_and_corrections(spark):
    points = spark.createDataFrame([(1, "Генерация СЭС {GVIE0002}")], "ID_Point bigint, PointName string")
    params = spark.createDataFrame([(7, 1, 153)], "ID_PP bigint, ID_Point bigint, ID_Param int")
    values = [(9, 0, 1000.0), (9, 30, 1000.0),  # nothing to resolve
              (10, 0, 1000.0), (10, 0, 1000.0), (10, 30, 900.0), (10, 30, 1100.0),  # one resent, one corrected
              (11, 0, 5e6), (11, 0, 800.0), (11, 30, None),  # a spike with a sound value beside it
              (12, 0, 5e6), (12, 30, 1000.0)]  # a spike alone
    readings = spark.createDataFrame([(7, datetime(2026, 3, 1, h, m), v) for h, m, v in values],
                                     "ID_PP bigint, DT timestamp_ntz, Val double")
    rows = meters.clean_labels(points, params, readings, AS_OF).orderBy("dt").drop("gtp", "dt").collect()
    assert [tuple(r) for r in rows] == [
        (2000.0, 2000.0, 0, 0, 0), (4000.0, 2100.0, 1, 1, 0), (5000800.0, 800.0, 0, 0, 1), (5001000.0, None, 0, 0, 1)]


def test_database_ranges_hold_every_reading_once(spark):
    first, last = datetime(2026, 3, 1), datetime(2026, 3, 2, 7, 13, 1)
    times = spark.sql("SELECT explode(sequence(timestamp_ntz'2026-03-01', timestamp_ntz'2026-03-02 07:13:01', "
                      "interval 1 second)) AS DT UNION ALL SELECT NULL").cache()
    for partitions in (1, 2, 7):
        counts = [times.where(r).count() for r in time_ranges(first, last, partitions)]
        assert len(counts) == partitions and sum(counts) == times.count()
        assert max(counts) - min(counts) <= 2
