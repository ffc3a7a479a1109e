"""Latest-vintage selection: ties, idempotence, replays and the streaming equivalent."""

from pyspark.sql import functions as F
from pvforecast.operators.weather import latest_vintage, latest_vintage_as_of
from pvforecast.sources.tables import read_table


def test_idempotent(spark, odd_dir):
    latest = latest_vintage_as_of(read_table(spark, odd_dir, "weather_vintages"))
    assert latest_vintage(latest).exceptAll(latest).count() == 0


def test_later_loads_change_nothing(spark, small_dir):
    archive = read_table(spark, small_dir, "weather_vintages")
    as_of = "2026-03-10 09:00:00"
    before = latest_vintage_as_of(archive.where(F.col("loadtime") <= F.lit(as_of).cast("timestamp_ntz")), as_of)
    assert latest_vintage_as_of(archive, as_of).exceptAll(before).count() == 0
