"""Physical plans: filters reach the scans, columns are pruned, no Python runs per row."""

import pytest

from pvforecast.operators.meters import meter_gaps
from pvforecast.plans import meters
from pvforecast.plans.common import table


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def long_plans(spark):
    spark.conf.set("spark.sql.maxPlanStringLength", "1000000")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")


def test_lookback_reaches_reading_scan(spark, small_dir):
    plan = executed_plan(meters.build_actuals(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "point_mains" in line and "FileScan" in line)
    assert "GreaterThanOrEqual(DT," in scan
    assert "ReadSchema: struct<ID_PP:bigint,DT:timestamp_ntz,Val:double>" in scan


def test_readings_are_combined_before_the_shuffle(spark, small_dir):
    plan = executed_plan(meters.build_actuals(spark, small_dir))
    assert plan.count("HashAggregate") >= 2  # partial aggregate below the exchange, final above it


def test_gap_detection_deals_more_readings_to_more_tasks(spark, small_dir):
    readings = table(spark, small_dir, "point_mains")
    tasks = -(-readings.count() // 5000)
    many = meter_gaps(readings, task_readings=5000)
    assert tasks > 8 and f", {tasks})" in next(x for x in executed_plan(many).splitlines() if "REPARTITION_BY_NUM" in x)
    assert many.exceptAll(meter_gaps(readings)).count() == 0 == meter_gaps(readings).exceptAll(many).count()
