"""Tables a job reads whole and replaces whole: in a database, or in Parquet files.

``JdbcTable`` is a database table (connection settings from the caller).
``VersionedParquetTable`` keeps each replacement as a new ``version=<n>`` folder and
reads only the latest, so a replacement becomes visible in one step, a failed write
leaves the previous content readable, and nothing is ever deleted. Unlike most
databases it also stores NaN amounts. ``ParquetSource`` is a read-only Parquet table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import folder_names, path_exists
from ledgerlens.sinks.jdbc import replace_table
from ledgerlens.sources.jdbc import jdbc_scan


@dataclass(frozen=True)
class JdbcTable:
    """A database table read whole and replaced whole.

    ``ranges`` = (column, lower, upper, parts) reads a large table in ``parts`` parallel
    range queries over a numeric column instead of through one connection; rows outside
    the bounds still land in the first or last range.
    """

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    ranges: tuple[str, int, int, int] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.ranges is None:
            return jdbc_scan(spark, self.url, table=self.table, properties=self.properties)
        column, lower, upper, parts = self.ranges
        return jdbc_scan(
            spark,
            self.url,
            table=self.table,
            properties=self.properties,
            partition_column=column,
            lower_bound=lower,
            upper_bound=upper,
            num_partitions=parts,
        )

    def replace(self, df: DataFrame, skip_empty: bool = True) -> bool:
        return replace_table(df, self.url, self.table, self.properties, skip_empty=skip_empty)


@dataclass(frozen=True)
class VersionedParquetTable:
    """A Parquet table replaced by writing a new version; readers see the latest."""

    path: str

    def latest(self, spark: SparkSession) -> int:
        """The newest version that is complete."""
        versions = [name for name in folder_names(spark, self.path) if name.startswith("version=")]
        return max(int(name.removeprefix("version=")) for name in versions if path_exists(spark, f"{self.path}/{name}/_SUCCESS"))

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table's content, by default of the newest version."""
        return spark.read.parquet(f"{self.path}/version={self.latest(spark) if version is None else version}")

    def replace(self, df: DataFrame, skip_empty: bool = True) -> bool:
        if skip_empty and df.isEmpty():
            return False
        version = time.time_ns()
        df.write.mode("errorifexists").parquet(f"{self.path.rstrip('/')}/version={version}")
        return True

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet table read whole."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)
