"""Edge cases of parsing, time arithmetic, rounding and text folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions import (
    accent_fold,
    elapsed_hours,
    parse_date_text,
    parse_timestamp_text,
    rounded_ratio,
)
from orderlens.plans.clean import delivery_days_column, delivery_days_fractional_column, late_flag_column


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_timestamp_text_parsing(spark):
    texts = ["2021-01-03 01:17:41", "2021-01-03 01:17:41.5", "", "NULL", "\\N", "0000-00-00 00:00:00",
             "pending", "2021-02-30 10:00:00", "2021-01-03", " 2021-01-03 01:17:41", None]
    got = one(spark, parse_timestamp_text("t"), [(t,) for t in texts], "t string")
    assert got == [
        dt.datetime(2021, 1, 3, 1, 17, 41),
        dt.datetime(2021, 1, 3, 1, 17, 41, 500000),
        None, None, None, None, None, None, None, None, None,
    ]


def test_date_text_parsing(spark):
    texts = ["2021-01-20", "2021-01-20 00:00:00", "2021-13-01", "2021-01-20x", "", None]
    got = one(spark, parse_date_text("t"), [(t,) for t in texts], "t string")
    assert got == [dt.date(2021, 1, 20), dt.date(2021, 1, 20), None, None, None, None]


def test_elapsed_hours_truncate_toward_zero(spark):
    data = [
        (dt.datetime(2021, 1, 1, 10, 59), dt.datetime(2021, 1, 1, 11, 1)),
        (dt.datetime(2021, 1, 1, 11, 30), dt.datetime(2021, 1, 1, 10, 0)),
        (dt.datetime(2017, 10, 15, 12, 0), dt.datetime(2017, 10, 16, 12, 0)),
    ]
    got = one(spark, elapsed_hours("a", "b"), data, "a timestamp_ntz, b timestamp_ntz")
    assert got == [0, -1, 24]


def test_elapsed_hours_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        data = [(dt.datetime(2017, 10, 15, 12, 0), dt.datetime(2017, 10, 16, 12, 0))]
        assert one(spark, elapsed_hours("a", "b"), data, "a timestamp_ntz, b timestamp_ntz") == [24]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _hours_frame(spark, hours):
    base = dt.datetime(2021, 6, 1, 0, 0)
    data = [(base, base + dt.timedelta(hours=h)) for h in hours]
    return spark.createDataFrame(data, "order_purchase_timestamp timestamp_ntz, order_delivered_timestamp timestamp_ntz")


def test_delivery_days_round_half_away_from_zero(spark):
    df = _hours_frame(spark, [11, 12, 60, -60, -12, 10000])
    assert [r[0] for r in df.select(delivery_days_column()).collect()] == [0, 1, 3, -3, -1, 417]


def test_delivery_days_fractional(spark):
    df = _hours_frame(spark, [60, -11, 1, 10000])
    got = [str(r[0]) for r in df.select(delivery_days_fractional_column()).collect()]
    assert got == ["2.50", "-0.46", "0.04", "416.67"]


def test_late_flag_compares_with_midnight(spark):
    data = [
        (dt.datetime(2021, 1, 7, 0, 0, 1), dt.date(2021, 1, 7)),
        (dt.datetime(2021, 1, 7, 0, 0, 0), dt.date(2021, 1, 7)),
        (dt.datetime(2021, 1, 9), None),
    ]
    df = spark.createDataFrame(data, "order_delivered_timestamp timestamp_ntz, order_estimated_delivery_date date")
    assert [r[0] for r in df.select(late_flag_column()).collect()] == [1, 0, 0]


def test_rounded_ratio_is_exact(spark):
    data = [(201, 200), (1, 3), (2, 3), (0, 0), (17500500, 100000)]
    got = one(spark, rounded_ratio("a", "b", 2), data, "a bigint, b bigint")
    assert got == [1.01, 0.33, 0.67, None, 175.01]
    assert one(spark, rounded_ratio("a", "b", 5, factor=100), [(1, 3)], "a bigint, b bigint") == [33.33333]


def test_accent_fold(spark):
    # Made-up city spellings: precomposed, upper case, decomposed (NFD) and plain.
    texts = ["São Paulo", "SÃO PAULO", "são paulo", "sao paulo", "rio ", "Alto Bédocu"]
    got = one(spark, accent_fold("t"), [(t,) for t in texts], "t string")
    assert got == ["sao paulo", "sao paulo", "sao paulo", "sao paulo", "rio ", "alto bedocu"]


def test_accent_fold_of_other_text(spark):
    # Made-up names: no text, empty, ASCII with white space kept, and a mark or a Korean syllable beside ASCII.
    texts = [None, "", " RIO\t", "A\u0301B", "A한"]
    got = one(spark, accent_fold("t"), [(t,) for t in texts], "t string")
    assert got == [None, "", " rio\t", "ab", "a\u1112\u1161\u11ab"]


def test_lowercase_keeps_accents_apart(spark):
    texts = ["São Paulo", "SÃO PAULO", "sao paulo"]
    got = set(one(spark, F.lower("t"), [(t,) for t in texts], "t string"))
    assert got == {"são paulo", "sao paulo"}
