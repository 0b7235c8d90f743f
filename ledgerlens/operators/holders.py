"""Keeping the customer master up to date from its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import HOLDER_COLUMNS


def usable() -> Column:
    """Whether a change names a customer and a known operation."""
    return F.coalesce(F.col("cod_cli").isNotNull() & F.col("op").isin("upsert", "delete"), F.lit(False))


def apply_changes(holders: DataFrame, changes: DataFrame) -> DataFrame:
    """The customers that exist after all usable changes, each as its last change left it.

    The master counts as each customer's first change. A change replaces the whole record,
    so only the last one matters, and one aggregation with partial results finds it.
    """
    attributes = F.struct(*[c for c in HOLDER_COLUMNS if c != "cod_cli"]).alias("record")
    first = holders.select("cod_cli", F.lit(False).alias("changed"), F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"), F.lit("upsert").alias("op"), attributes)
    later = changes.where(usable()).select("cod_cli", F.lit(True).alias("changed"), "changed_at", "change_id", "op", attributes)
    last = first.union(later).groupBy("cod_cli").agg(F.max(F.struct("changed", "changed_at", "change_id", "op", "record")).alias("last"))
    return last.where("last.op = 'upsert'").select("cod_cli", "last.record.*").select(*HOLDER_COLUMNS)
