"""Writing the rows of one job under what became of them.

A job that sets some rows aside has several results: the usable rows, and those refused for
one reason or another. Each row is computed once and stored once, under its outcome; every
result is then read from its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

USABLE = "usable"
OUTCOME = "outcome"


@dataclass(frozen=True)
class Outcomes:
    """Stored rows, by outcome."""

    spark: SparkSession
    path: str
    schema: StructType

    def all(self) -> DataFrame:
        """Every row, with its ``outcome``."""
        return self.spark.read.schema(StructType([*self.schema.fields, StructField(OUTCOME, StringType())])).parquet(self.path)

    def usable(self) -> DataFrame:
        """The rows that are not set aside. Only their folder is read."""
        return self.all().where(F.col(OUTCOME) == USABLE).drop(OUTCOME)

    def set_aside(self) -> DataFrame:
        """The other rows, with their ``outcome``."""
        return self.all().where(F.col(OUTCOME) != USABLE)


def store(rows: DataFrame, outcome: Column, path: str, columns: list[str] | None = None) -> Outcomes:
    """Writes ``columns`` of the rows, by default all, to a folder per ``outcome`` under ``path``, which must not exist.

    A row without an outcome is usable.
    """
    columns = columns or rows.columns
    rows.select(*columns, F.coalesce(outcome, F.lit(USABLE)).alias(OUTCOME)).write.partitionBy(OUTCOME).parquet(path)
    return Outcomes(rows.sparkSession, path, rows.select(*columns).schema)
