import datetime as dt

from pyspark.sql import functions as F

from particula.functions import floor_to_hour, try_utc_timestamp, utc_day_of_week, utc_hour, utc_month


def _utc(*args):
    return dt.datetime(*args)


def test_every_spelling_parses_to_the_same_instant(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [
            "2024-06-01T01:00:00+01:00",
            "2024-06-01T01:00:00.000+01:00",
            "2024-06-01T00:00:00Z",
            "2024-06-01T00:00:00",
            "2024-06-01 05:30:00+05:30",
            "2024-06-01T01:00+01:00",
            "2024-06-01T00:00",
            "2024-05-31T20:00:00-04:00",
        ]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        micros = {r[0] for r in df.select(F.unix_micros(try_utc_timestamp(F.col("s")))).collect()}
        assert micros == {1717200000000000}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bad_text_is_null_for_try_and_fails_strictly(spark):
    import pytest
    from pyspark.errors import PySparkException

    from particula.functions import utc_timestamp

    df = spark.createDataFrame([("not a time",), (None,)], "s string")
    assert [r[0] for r in df.select(try_utc_timestamp(F.col("s"))).collect()] == [None, None]
    with pytest.raises(PySparkException):
        df.select(utc_timestamp(F.col("s"))).collect()
    assert spark.createDataFrame([(None,)], "s string").select(utc_timestamp(F.col("s"))).collect()[0][0] is None


def test_calendar_fields_in_utc(spark):
    rows = [("2024-01-01T06:00:00+00:00",), ("2024-06-01T00:30:00+01:00",), ("2024-12-29T23:00:00+00:00",)]
    df = spark.createDataFrame(rows, "s string").select(try_utc_timestamp(F.col("s")).alias("t"))
    got = df.select(utc_hour("t"), utc_day_of_week("t"), utc_month("t")).collect()
    assert [tuple(r) for r in got] == [(6, 0, 1), (23, 4, 5), (23, 6, 12)]


def test_floor_to_hour_with_half_hour_offsets(spark):
    df = spark.createDataFrame([("2024-06-01 01:00:00+05:30",)], "s string")
    got = df.select(F.unix_micros(floor_to_hour(try_utc_timestamp(F.col("s"))))).collect()[0][0]
    assert got == int(_utc(2024, 5, 31, 19, 0).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
