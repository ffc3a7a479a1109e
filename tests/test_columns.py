"""Single-column expressions on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from pvforecast.functions import columns as C


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_market_time_keeps_half_hours(spark):
    df = spark.createDataFrame([(5.0,), (2.0,), (5.5,)], "tz double").withColumn(
        "local", F.lit("2024-01-28 00:00:00").cast("timestamp_ntz"))
    got = [r[0] for r in df.select(C.to_market_time("local", "tz")).collect()]
    assert got == [dt.datetime(2024, 1, 27, 22, 0), dt.datetime(2024, 1, 28, 1, 0), dt.datetime(2024, 1, 27, 21, 30)]


def test_preciptype_flattening(spark):
    got = one_col(spark, [["rain", "snow"], ["rain"], None, []], "a array<string>", C.flatten_preciptype("a"))
    assert got == ["rain,snow", "rain", "None", "None"]


def test_solarenergy_blank_and_null_are_zero(spark):
    assert one_col(spark, [" ", "0.4", None, ""], "s string", C.clean_solarenergy("s")) == [0.0, 0.4, 0.0, 0.0]


def test_station_code_from_point_name(spark):
    names = ["Генерация A {GVIE0123}", "Генерация A {GVIE0123}   ", "x"]
    assert one_col(spark, names, "n string", C.extract_station_code("n")) == ["GVIE0123", "GVIE0123", None]


def test_rounding_to_hundreds_half_even(spark):
    got = one_col(spark, [50.0, 150.0, 250.0, 251.0, -150.0, -40.0], "v double", C.round_actuals("v"))
    assert got == [0.0, 200.0, 200.0, 300.0, -200.0, 0.0]
    assert all(str(v) != "-0.0" for v in got)


def test_station_encoding(spark):
    codes = ["GVIE0123", "GKZV0004", "GKZ00002", "GROZ0003", "GXXX0001"]
    assert one_col(spark, codes, "g string", C.encode_station("g")) == [10123, 40004, 200002, 30003, None]


def test_forecast_family_is_literal_and_case_sensitive(spark):
    got = one_col(spark, ["GVIE0001", "GKZV0001", "GKZ00001", "groz0001", "XGROZ1"], "g string",
                  C.is_forecast_family("g"))
    assert got == [True, False, True, False, True]


def test_hour_floor_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = one_col(spark, ["2026-03-16 01:45:30"], "s string", C.hour_floor(F.col("s").cast("timestamp_ntz")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2026, 3, 16, 1, 0)]


def test_cluster_settings_scale_with_input():
    from pvforecast.session import cluster_settings

    small = cluster_settings(10 * 2**30, 16, "hdfs:///checkpoints")
    big = cluster_settings(100 * 2**40, 8000, "hdfs:///checkpoints")
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert int(big["spark.sql.shuffle.partitions"]) == 40960
    assert big["spark.checkpoint.dir"] == "hdfs:///checkpoints"


def test_nan_reads_as_null(spark, scratch):
    from pvforecast.sources.tables import read_table

    rows = [("GVIE0001", "1", "2", float("nan")), ("GVIE0002", "1", "2", 5.0)]
    spark.createDataFrame(rows, "gtp string, lat string, lng string, def_power double").write.parquet(
        f"{scratch}/stations.parquet")
    got = {r["gtp"]: r["def_power"] for r in read_table(spark, scratch, "stations").collect()}
    assert got == {"GVIE0001": None, "GVIE0002": 5.0}
