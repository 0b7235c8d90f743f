"""Joins of transaction facts to the customer dimension.

Spark broadcasts the dimension when its size in bytes is within
``spark.sql.autoBroadcastJoinThreshold``. A larger one is joined with a sort-merge join,
where adaptive execution splits the partitions of hot customers (one customer may hold a
third of the messages) instead of letting one task take them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import HOLDER_COLUMNS, TXN_COLUMNS


def join_dimension(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join facts to a dimension; null keys never match."""
    return facts.join(dim, facts[fact_key] == dim[dim_key], how)


def enrich(txns: DataFrame, holders: DataFrame, txn_columns: list[str] | None = None) -> DataFrame:
    """Transaction messages with their customer's seven columns; messages of unknown or
    null customers are dropped. Repeated messages give repeated rows."""
    cols = txn_columns or TXN_COLUMNS
    joined = join_dimension(txns, holders, "id", "cod_cli", "inner")
    return joined.select(*cols, *HOLDER_COLUMNS)


def enrich_salted(txns: DataFrame, holders: DataFrame, salts: int) -> DataFrame:
    """As :func:`enrich`, for plans that can't be changed while they run, such as stateful streams.

    Each customer is repeated under every salt, and each message takes one salt by its
    content, so that a busy customer's messages spread over up to ``salts`` tasks.
    """
    facts = txns.withColumn("salt", F.pmod(F.xxhash64(*TXN_COLUMNS), F.lit(salts)).cast("int"))
    repeated = holders.select(*HOLDER_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("copy"))
    joined = facts.join(repeated.hint("merge"), (F.col("id") == F.col("cod_cli")) & (F.col("salt") == F.col("copy")))
    return joined.select(*TXN_COLUMNS, *HOLDER_COLUMNS)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table's bytes is within the session's limit for broadcasts."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def busiest_customers(txns: DataFrame) -> DataFrame:
    """The ids that over a thousandth of the messages have each, so fewer than a thousand."""
    counts = txns.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") * 1000 > txns.agg(F.count("id")).scalar()).select("id")


def lookup_holders(txns: DataFrame, holders: DataFrame) -> DataFrame:
    """Customers referred to by at least one message, each once.

    The message ids are made distinct first; the partial aggregation collapses a hot
    customer inside each task before anything is shuffled.
    """
    ids = txns.select("id").where(F.col("id").isNotNull()).distinct()
    return holders.join(ids, holders["cod_cli"] == ids["id"], "left_semi")


def unmatched(txns: DataFrame, holders: DataFrame) -> DataFrame:
    """Messages the customer join drops, with ``reason`` null_id or unknown_customer."""
    keys = holders.select("cod_cli")
    dropped = join_dimension(txns, keys, "id", "cod_cli", "left_anti")
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("unknown_customer"))
    return dropped.select(*TXN_COLUMNS, reason.alias("reason"))
