"""Time-text parsing, text cleaning, exact rounding and the CSV dialect."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.numbers import mean_half_away
from mercato.functions.text import clean_city, clean_state, clean_status
from mercato.functions.timestamps import day_difference, parse_time_text
from mercato.sources.files import read_csv

TIME_CASES = [
    ("2018-01-05 10:00:00", dt.datetime(2018, 1, 5, 10, 0, 0)),
    ("2018-1-5 1:2:3", dt.datetime(2018, 1, 5, 1, 2, 3)),
    ("2018-01-05 10:00:00.123", dt.datetime(2018, 1, 5, 10, 0, 0)),
    ("2018-01-05 10:00:00 junk", dt.datetime(2018, 1, 5, 10, 0, 0)),
    (" 2018-01-05 10:00:00", dt.datetime(2018, 1, 5, 10, 0, 0)),
    ("2018-01-05 10:00:00 UTC-3", dt.datetime(2018, 1, 5, 10, 0, 0)),
    ("2018-01-05", None),
    ("2018-01-05T10:00:00", None),
    ("2018-02-30 00:00:00", None),
    ("2018-01-05 25:00:00", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_time_text_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIME_CASES], "s string")
    got = [r[0] for r in df.select(parse_time_text("s")).collect()]
    assert got == [w for _, w in TIME_CASES]


def test_time_text_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:00:00",)], "s string")
        assert df.select(parse_time_text("s")).first()[0] == dt.datetime(2017, 10, 15, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_day_difference_is_calendar_days(spark):
    df = spark.createDataFrame([("2018-01-13 00:00:01", "2018-01-10 23:59:59"), ("2018-01-08 23:59:59", "2018-01-10 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(day_difference(parse_time_text("a"), parse_time_text("b"))).collect()]
    assert got == [3, -2]


def test_text_cleaning(spark):
    # made-up city spellings for the test
    df = spark.createDataFrame(
        [("São Paulo", " sp"), ("SAO  PAULO ", "SP "), ("são paulo", "Sp"), ("", ""), (None, None)], "c string, s string"
    )
    rows = df.select(clean_city("c"), clean_state("s")).collect()
    assert [tuple(r) for r in rows] == [("sao paulo", "SP")] * 3 + [(None, None), (None, None)]
    st = spark.createDataFrame([(" Delivered ",), ("DELIVERED",), (None,)], "s string")
    assert [r[0] for r in st.select(clean_status("s")).collect()] == ["delivered", "delivered", None]


def test_mean_half_away_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 3), (Decimal("2.00"), 3), (Decimal("1.00"), 0)],
        "t decimal(38,2), n long",
    )
    got = [r[0] for r in df.select(mean_half_away("t", "n", 2)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.33"), Decimal("0.67"), None]


def test_csv_dialect(spark, tmp_path):
    # made-up export rows for the test: quotes, a comma and a line break in one field
    path = tmp_path / "export.csv"
    path.write_text('id,zip,msg\n1,01037,"a ""q"", b\nsecond"\n2,20040,NA\n3,30140,\n', encoding="utf-8")
    declared = (
        read_csv(spark, str(path), multi_line=True, null_tokens=["NA"])
        .select(F.col("id").cast("int"), "zip", "msg")
        .orderBy("id")
        .collect()
    )
    assert len(declared) == 3
    assert declared[0].msg == 'a "q", b\nsecond' and declared[0].zip == "01037"
    assert declared[1].msg is None and declared[2].msg is None
    inferred = read_csv(spark, str(path), multi_line=True, infer=True).orderBy("id").collect()
    assert inferred[0].zip == 1037
