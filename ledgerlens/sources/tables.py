"""Parquet tables kept one per name in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet file in a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A pattern for one table, stored as a file or as a folder of part files.

    A stream only watches folders and patterns, never a single file by its own path.
    """
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A batch read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the table's files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_pattern(folder, name))
