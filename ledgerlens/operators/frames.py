"""Whole-frame helpers: header normalisation, strict typing, SQL over named frames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_header_text, unique_names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule (lower-case, space to '_', no '.' or '/',
    one pass of '__' to '_'); blank names become ``_c<position>``. Raises when two
    names collide."""
    return df.toDF(*unique_names([normalize_header_text(c, i) for i, c in enumerate(df.columns)]))


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types with strict (ANSI) casts: a value that
    does not convert fails the job instead of becoming null."""
    return df.withColumns({name: F.col(f"`{name}`").cast(t) for name, t in types.items()})


def sql_over_views(spark: SparkSession, steps: Sequence[tuple[str, str]], cache: Sequence[str] = (), **frames: DataFrame) -> DataFrame:
    """Register ``frames`` as temporary views, run each (name, SQL) step in order as a
    new view, and return the last. Steps named in ``cache`` are cached while the chain
    runs (for a result read more than once) and released by :func:`release`."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    result = None
    for name, sql in steps:
        result = spark.sql(sql)
        if name in cache:
            result = result.cache()
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no SQL steps given")
    return result


def release(spark: SparkSession, names: Sequence[str]) -> None:
    """Uncache and drop the named temporary views."""
    for name in names:
        if spark.catalog.tableExists(name):
            spark.table(name).unpersist()
        spark.catalog.dropTempView(name)
