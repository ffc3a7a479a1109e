"""Small hand-built tables with known answers."""

import datetime as dt


from pvforecast.operators.datasets import scoring_window, training_set
from pvforecast.operators.meters import build_actuals
from pvforecast.operators.weather import latest_vintage
from pvforecast.schemas import POINT_MAINS, POINT_PARAMS, POINTS, STATIONS, WEATHER_VINTAGES

AS_OF = "2024-01-27 09:00:00"


def _meters(spark, readings):
    points = spark.createDataFrame([(1, "Генерация СЭС Тест {GVIE0123}  "), (2, "Потребление СН Тест {GVIE0123}")], POINTS)
    params = spark.createDataFrame([(10, 1, 153), (11, 1, 154), (20, 2, 153)], POINT_PARAMS)
    return points, params, spark.createDataFrame(readings, POINT_MAINS)


def _weather_row(hour: dt.datetime, loaded: dt.datetime, radiation: float):
    row = {c: None for c in WEATHER_VINTAGES.names}
    row.update(gtp="GVIE0123", datetime=hour, tzoffset=3.0, datetime_msc=hour, loadtime=loaded,
               solarradiation=radiation)
    return tuple(row[c] for c in WEATHER_VINTAGES.names)


def test_hour_is_stamped_with_its_first_reading(spark):
    d = dt.datetime(2024, 1, 20)
    # made up for the test: two readings in hour 10, one at 11:30, and a non-energy parameter
    readings = [(10, d.replace(hour=10), 120.0), (10, d.replace(hour=10, minute=30), 140.0),
                (10, d.replace(hour=11, minute=30), 500.0), (11, d.replace(hour=10), 9999.0)]
    points, params, mains = _meters(spark, readings)
    actuals = build_actuals(points, params, mains, AS_OF)
    got = sorted((r["dt"], r["fact"]) for r in actuals.collect())
    assert got == [(d.replace(hour=10), 300.0), (d.replace(hour=11, minute=30), 500.0)]
    weather = spark.createDataFrame(
        [_weather_row(d.replace(hour=h), d - dt.timedelta(days=1), 1.0) for h in (10, 11)], WEATHER_VINTAGES)
    stations = spark.createDataFrame([("GVIE0123", "1", "2", 5.0)], STATIONS)
    train = training_set(stations, weather, actuals, AS_OF).collect()
    assert [(r["datetime_msc"], r["fact"], r["def_power"]) for r in train] == [(d.replace(hour=10), 300.0, 5000.0)]


def test_later_load_wins_in_either_order(spark):
    hour = dt.datetime(2024, 1, 28, 12)
    early, late = _weather_row(hour, dt.datetime(2024, 1, 26, 7), 1.0), _weather_row(hour, dt.datetime(2024, 1, 27, 7), 2.0)
    for rows in ([early, late], [late, early]):
        got = latest_vintage(spark.createDataFrame(rows, WEATHER_VINTAGES)).collect()
        assert [r["solarradiation"] for r in got] == [2.0]


def test_scoring_window_has_49_hours(spark):
    hours = [(dt.datetime(2024, 1, 28) + dt.timedelta(hours=h),) for h in range(72)]
    df = spark.createDataFrame(hours, "datetime_msc timestamp_ntz")
    assert scoring_window(df, AS_OF).count() == 49
