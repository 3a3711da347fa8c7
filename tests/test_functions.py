"""Golden values of the column functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from medledger.functions.dates import age_in_years, d8_blank, legacy_datetime_text, parse_d8, start_timestamp
from medledger.functions.numbers import parse_number, percent_decimal, percent_hundredths, percent_text
from medledger.functions.text import norm_code, norm_id
from medledger.plans.text_fields import tagged_value


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_norm_id_folds_case_blanks_and_zero_guid(spark):
    got = one(spark, norm_id("x"), [(" ab-c ",), ("",), ("00000000-0000-0000-0000-000000000000",), (None,)], "x string")
    assert got == ["AB-C", None, None, None]
    twice = one(spark, norm_id(norm_id("x")), [(" ab ",)], "x string")
    assert twice == ["AB"]
    assert one(spark, norm_code("x"), [(" f32.9 ",), ("  ",)], "x string") == ["F32.9", None]


def test_parse_d8(spark):
    rows = [("20180105",), ("20180230",), ("",), ("2018013",), (None,), (" 20171231 ",)]
    assert one(spark, parse_d8("x"), rows, "x string") == [
        dt.date(2018, 1, 5), None, None, None, None, dt.date(2017, 12, 31)]
    assert one(spark, d8_blank("x"), rows, "x string") == [False, False, True, False, None, False]


def test_age_completed_years_and_leap_birthdays(spark):
    rows = [(dt.date(2005, 1, 1),), (dt.date(2005, 1, 2),), (dt.date(2004, 2, 29),)]
    assert one(spark, age_in_years("d", dt.date(2017, 1, 1)), rows, "d date") == [12, 11, 12]
    assert one(spark, age_in_years("d", dt.date(2017, 2, 28)), rows[2:], "d date") == [12]
    assert one(spark, age_in_years("d", dt.date(2017, 3, 1)), rows[2:], "d date") == [13]


def test_legacy_datetime_text(spark):
    rows = [(dt.date(2018, 1, 5), "0905"), (dt.date(2018, 11, 15), "1330"), (dt.date(2018, 11, 15), "1200"),
            (dt.date(2018, 11, 15), "0000"), (dt.date(2018, 11, 15), "2460"), (dt.date(2018, 11, 15), None)]
    expr = legacy_datetime_text(start_timestamp("d", "t"))
    assert one(spark, expr, rows, "d date, t string") == [
        "Jan  5 2018  9:05AM", "Nov 15 2018  1:30PM", "Nov 15 2018 12:00PM", "Nov 15 2018 12:00AM", None, None]


def test_parse_number(spark):
    rows = [("1e3",), ("$5",), (" 30 ",), ("1.5",), ("x",), ("",), (".5",), ("-2",), (None,)]
    got = one(spark, parse_number("x"), rows, "x string")
    assert got == [Decimal("1000"), None, Decimal("30"), Decimal("1.5"), None, None, Decimal("0.5"), Decimal("-2"),
                   None]


def test_percent_golden(spark):
    rows = [(17, 54), (2, 3), (0, 5), (5, 0), (1_000_000, 2_000_000), (1, 8)]
    h = percent_hundredths("n", "d")
    assert one(spark, percent_text(h), rows, "n long, d long") == [
        "31.48%", "66.67%", "0.00%", None, "50.00%", "12.50%"]
    assert one(spark, percent_text(h, symbol=False), rows[1:2], "n long, d long") == ["66.67"]
    assert one(spark, percent_decimal(h), rows[:1], "n long, d long") == [Decimal("31.48")]


def test_tagged_value_golden(spark):
    def run(text, start, end, **kw):
        return one(spark, tagged_value(F.col("x"), start, end, **kw), [(text,)], "x string")[0]

    assert run("a <b> x y </b>", "<b>", "</b>") == "x y"
    assert run("a <b> x y </b>", "<b>", "</b>", remove_spaces=True) == "xy"
    assert run("Dose: 5 mg", "Dose:", None) == "5 mg"
    assert run("<b>1</b><b>2</b>", "<b>", "</b>", start_pos=2) == "2"
    assert run("<b>1<b>2</b>", "<b>", "</b>") == "12"
    assert run("<b>1", "<b>", "</b>") is None
    assert run("ab<b>1</b>", "<b>", "</b>", start_pos=5) is None
    assert run("<TITLE> Straße \t</Title>", "<title>", "</title>") == "Straße \t"
    assert run("<title>a\nb</title>", "<title>", "</title>") == "a\nb"
    assert run("<ti\ntle>a</title>", "<title>", "</title>") is None
    assert run("<title>" + "x" * 9000 + "</title>", "<title>", "</title>") == "x" * 8000
    assert run(None, "<title>", "</title>") is None


def test_wall_clock_literal_is_zone_less(spark):
    from medledger.functions.dates import wall_clock

    row = spark.range(1).select(wall_clock(dt.datetime(2018, 6, 30, 13, 5)).alias("t")).first()
    assert row.t == dt.datetime(2018, 6, 30, 13, 5)
    assert spark.range(1).select(wall_clock(dt.date(2018, 6, 30))).schema[0].dataType.simpleString() == "timestamp_ntz"
