"""Post-processing on a hand-built two-station series with known answers."""

import datetime as dt

AS_OF = "2024-01-27 09:00:00"


def _rows(spark):
    # per station: (raw prediction, recent cap or None for no history); capacity per station below
    a = [(-5, 300), (100, 400), (-1, 150), (0, 900), (400, 900), (2000, 1200), (-3, 800)]
    b = [(0, 700), (200, 0), (50, -100), (600, None)]
    start = dt.datetime(2024, 1, 28)
    score, train = [], []
    for gtp, series, cap_kw in (("GVIE0001", a, 1000.0), ("GVIE0002", b, 500.0)):
        for i, (p, cap) in enumerate(series):
            t = start + dt.timedelta(hours=i)
            score.append((gtp, t, i, float(p), cap_kw))
            if cap is not None:
                train.append((gtp, dt.datetime(2024, 1, 20, i), i, float(cap)))
    score_df = spark.createDataFrame(score, "gtp string, datetime_msc timestamp_ntz, hour int, prediction double, def_power double")
    train_df = spark.createDataFrame(train, "gtp string, datetime_msc timestamp_ntz, hour int, fact double")
    return score_df, train_df


def _values(df):
    return {(r["gtp"], r["dt"].hour): r["value"] for r in df.collect()}


def test_fill_missing_weather(spark):
    from pvforecast.operators.weather import fill_missing_weather

    df = spark.createDataFrame([(None, None, 1.0)], "conditions string, temp double, dew double")
    assert tuple(fill_missing_weather(df).first()) == ("0", 0.0, 1.0)


def test_salted_join_equals_plain_join(spark):
    from pvforecast.operators.joins import join_derived

    # one hot key holding most rows, a key without statistics, and a null key
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (None, 0)], "k int, v int")
    small = spark.createDataFrame([(1, 10.0), (3, 30.0)], "k int, s double")
    expected = big.join(small, ["k"], "left")
    for limit in (10, 0):
        got = join_derived(big, small, ["k"], "left", max_rows=limit, salts=4)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
