"""File readers and writers, header normalisation, strict typing and SQL over views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.frames import coerce_types, normalize_columns, release, sql_over_views
from ledgerlens.sinks.files import csv_sink, json_records_sink


def ranking_file(spark, folder, scratch, prefix):
    """The lines of one ranking kind written back as a text file."""
    lines = spark.read.parquet(f"{folder}/ranking_lines.parquet").where(F.col("file_name").startswith(prefix))
    target = f"{scratch}/{prefix}csv"
    lines.orderBy("file_name", "line_no").where((F.col("line_no") > 1) | (F.col("file_name") == lines.agg(F.min("file_name")).first()[0])).select("line").coalesce(1).write.text(target)
    return target


def test_header_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`Total Refs.` int, `total_refs` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_strict_types(spark):
    df = spark.createDataFrame([("1", "2.5")], "a string, b string")
    assert coerce_types(df, {"a": "bigint", "b": "double"}).first() == (1, 2.5)
    with pytest.raises(Exception):
        coerce_types(spark.createDataFrame([("x",)], "a string"), {"a": "int"}).collect()


def test_csv_and_json_sinks(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    csv_sink(df, f"{scratch}/csv")
    assert sorted(tuple(r) for r in spark.read.csv(f"{scratch}/csv").collect()) == [("1", None), ("2", "b")]
    json_records_sink(df, f"{scratch}/json")
    text = sorted(r.value for r in spark.read.text(f"{scratch}/json").collect())
    assert text == ['{"k":1,"v":null}', '{"k":2,"v":"b"}']


def test_sql_over_views(spark):
    a = spark.createDataFrame([("X", 1), ("x", 1), ("y", 2)], "t string, v int")
    b = spark.createDataFrame([("x", 9)], "t string, w int")
    out = sql_over_views(
        spark,
        [("a1", "SELECT DISTINCT lower(t) AS t, v FROM a"), ("joined", "SELECT a1.t, v, w FROM a1 JOIN b ON a1.t = lower(b.t)")],
        cache=["a1"],
        a=a,
        b=b,
    )
    assert [tuple(r) for r in out.collect()] == [("x", 1, 9)]
    release(spark, ["a1", "joined", "a", "b"])
    assert not spark.catalog.tableExists("a1")
