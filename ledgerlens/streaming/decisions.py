"""Streaming transaction decisions.

Each micro-batch is decided by the same batch operators (``foreachBatch``), joined to
the customer table as it stands when that batch runs: the loader is called per batch
and nothing of it is cached, so new or changed customers apply from the next batch. With
:class:`~ledgerlens.streaming.runner.PinnedTable` a replayed batch sees the same customers again.
Outputs go to per-batch folders that a replayed batch replaces (exactly once).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.rules import STREAM, Profile
from ledgerlens.operators.decisions import attach_customer_decisions, decide, decide_txns, decision_counts
from ledgerlens.operators.joins import enrich, enrich_salted, fits_broadcast
from ledgerlens.streaming.runner import EpochFolders, start_foreach_batch

# The customers for a micro-batch, by its number.
HolderLoader = Callable[[int], DataFrame]

# Tasks that may share the messages of one customer in a running count.
SALTS = 16

COUNTS = T.StructType([T.StructField("decision", T.StringType()), T.StructField("n", T.LongType())])


def decide_stream(
    txns: DataFrame,
    load_holders: HolderLoader,
    output: EpochFolders,
    checkpoint: str,
    trigger: dict | None = None,
    profile: Profile = STREAM,
) -> StreamingQuery:
    """Per-message decisions of a transaction stream, appended batch by batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        output.write(decide_txns(batch, load_holders(batch_id), profile), batch_id)

    return start_foreach_batch(txns, each, checkpoint, trigger)


def customer_grain_stream(
    txns: DataFrame,
    load_holders: HolderLoader,
    output: EpochFolders,
    checkpoint: str,
    trigger: dict | None = None,
    profile: Profile = STREAM,
) -> StreamingQuery:
    """Every message of a micro-batch gets its customer's combined decision text over
    that batch (so the text depends on where batches split); ``batch_id`` is kept."""

    def each(batch: DataFrame, batch_id: int) -> None:
        decided = attach_customer_decisions(batch, load_holders(batch_id), profile)
        output.write(decided.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return start_foreach_batch(txns, each, checkpoint, trigger)


def enrich_current_stream(
    txns: DataFrame,
    load_holders: HolderLoader,
    output: EpochFolders,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Each micro-batch joined to the customer table as loaded for that batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich(batch, load_holders(batch_id))
        output.write(enriched.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)

    return start_foreach_batch(txns, each, checkpoint, trigger)


def decision_counts_stream(
    txns: DataFrame,
    holders: DataFrame,
    output: EpochFolders,
    checkpoint: str,
    trigger: dict | None = None,
    profile: Profile = STREAM,
    salts: int = SALTS,
) -> StreamingQuery:
    """Running counts per decision text, restated whole at every trigger (complete
    mode). The counts live in the stream's state store, so a restart from the same
    checkpoint continues them without loss or double counting.

    Customers too many to broadcast are joined under ``salts``, as Spark can't split the
    busiest ones of such a stream while it runs."""
    enriched = enrich(txns, holders) if fits_broadcast(holders) else enrich_salted(txns, holders, salts)
    counts = decide(enriched, profile).groupBy("decision").agg(F.count(F.lit(1)).alias("n"))

    def each(batch: DataFrame, batch_id: int) -> None:
        output.write(batch, batch_id)

    return start_foreach_batch(counts, each, checkpoint, trigger, output_mode="complete")


def decision_counts_by_batch(
    txns: DataFrame,
    load_holders: HolderLoader,
    output: EpochFolders,
    checkpoint: str,
    trigger: dict | None = None,
    profile: Profile = STREAM,
) -> StreamingQuery:
    """Running counts per decision text for a customer table too large to broadcast.

    Each micro-batch is reduced to (customer, overdraft flag) groups before the join, so a
    hot customer collapses inside each task, and the join runs as an ordinary query with
    adaptive skew handling. The batch's counts are added to the previous committed
    snapshot and the whole table is restated as this batch's snapshot; a replayed batch
    finds its snapshot committed and is skipped, so counts are neither lost nor doubled.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = decision_counts(batch, load_holders(batch_id), profile)
        previous = output.read_latest(spark, COUNTS)
        total = counts.unionByName(previous).groupBy("decision").agg(F.sum("n").cast("bigint").alias("n"))
        output.write(total, batch_id)

    return start_foreach_batch(txns, each, checkpoint, trigger)
