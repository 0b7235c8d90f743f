"""Decimal commas, strict number parsing, header names and delimited lines."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_datetime_ntz, serial_date
from ledgerlens.functions.text import (
    normalize_header,
    normalize_header_text,
    parse_decimal,
    parse_float,
    parse_grouped_decimal,
    split_fields,
    split_quoted,
)
from ledgerlens.sources.rankings import JCS, SCIMAGO


@pytest.mark.parametrize(
    "text, expected",
    [("62,937", Decimal("62.94")), ("0,125", Decimal("0.13")), ("-0,125", Decimal("-0.13")), ("1,234,567", None), ("n/a", None),
     ("0,736", Decimal("0.74")), ("", None), (" 1,5", None), ("1e3", None), ("+2", Decimal("2.00"))],
)
def test_decimal_comma(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_decimal(F.col("t")).alias("v")).first().v
    assert got == expected


def test_floats(spark):
    df = spark.createDataFrame([("12,345",), ("2,345",), ("2.345",), ("1,234,567",)], "t string")
    got = [r.a for r in df.select(parse_float(F.col("t"), comma=True).alias("a")).collect()]
    assert got[0] == pytest.approx(12.345) and got[3] is None
    plain = [r.b for r in df.select(parse_float(F.col("t")).alias("b")).collect()]
    assert plain[1] is None and plain[2] == pytest.approx(2.345)


def test_header_names():
    assert normalize_header_text("Cites / Doc. (2years)", 13) == "cites_doc_(2years)"
    assert normalize_header_text("Total Docs. (3years)", 9) == "total_docs_(3years)"
    assert normalize_header_text("Ref. / Doc.", 14) == "ref_doc"
    assert normalize_header_text("", 3) == "_c3"
    assert JCS.columns == ["rank", "full_journal_title", "total_cites", "_c3", "journal_impact_factor", "eigenfactor_score", "_c6", "_c7"]
    assert len(SCIMAGO.columns) == 18


def test_header_names_in_spark_match(spark):
    names = [(h, i) for i, h in enumerate(SCIMAGO.raw_names + JCS.raw_names)]
    df = spark.createDataFrame([(h or None, i) for h, i in names], "h string, i int")
    got = [r.n for r in df.select(normalize_header(F.col("h"), F.col("i")).alias("n")).collect()]
    assert got == [normalize_header_text(h, i) for h, i in names]


def test_delimited_lines(spark):
    line = '1;"a;b ""q""";;x; '
    df = spark.createDataFrame([(line,)], "l string")
    parsed = df.select(split_fields(F.col("l"), ["a", "b", "c", "d", "e", "f"]).alias("r")).first().r
    assert tuple(parsed) == ("1", 'a;b "q"', None, "x", " ", None)
    fields = df.select(split_quoted(F.col("l")).alias("f")).first().f
    assert fields == ["1", 'a;b "q"', None, "x", " "]
    header = spark.createDataFrame([(JCS.header,)], "l string").select(split_quoted(F.col("l")).alias("f")).first().f
    assert len(header) == 8 and header[3] is None and header[7] is None


@pytest.mark.parametrize(
    "text, ok",
    [("2026-02-28 23:59:59", True), ("2024-02-29 00:00:00", True), ("2026-02-30 00:00:00", False), ("2026-13-01 00:00:00", False),
     ("2026-01-01T00:00:00", False), ("01/02/2026 00:00:00", False), ("", False), ("2026-01-01 24:00:00", False),
     ("2026-01-01 00:00:60", False), ("2026-1-01 00:00:00", False)],
)
def test_strict_datetimes(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_datetime_ntz(F.col("t")).alias("v")).first().v
    assert (got is not None) == ok


def test_serial_dates(spark):
    df = spark.createDataFrame([(46023,), (0,), (None,)], "d int")
    got = [r.v for r in df.select(serial_date(F.col("d")).alias("v")).collect()]
    assert [str(v) if v else None for v in got] == ["2026-01-01", "1899-12-30", None]


@pytest.mark.parametrize(
    "text, group, dec, expected",
    [("12,345", ",", ".", Decimal("12345.00")), ("1,234,567", ",", ".", Decimal("1234567.00")), ("1,23", ",", ".", None),
     ("1.033,06", ".", ",", Decimal("1033.06")), ("-592,10", ".", ",", Decimal("-592.10")), ("12345", ",", ".", Decimal("12345.00")),
     ("1,2345", ",", ".", None), ("n/d", ".", ",", None)],
)
def test_grouped_numbers(spark, text, group, dec, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_grouped_decimal(F.col("t"), group, dec).alias("v")).first().v
    assert got == expected
