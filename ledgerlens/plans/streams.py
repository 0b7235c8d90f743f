"""Streaming jobs over the tables folder, run to completion.

Each job streams its table's file(s) from the tables folder with a fresh checkpoint
under the session's checkpoint folder, processes everything available, stops, and
returns the stream's output as written. The same library calls with a processing-time
trigger and a fixed checkpoint run them continuously.

Jobs that look customers up take the master by default. Given ``customers``, the table that
:func:`~ledgerlens.plans.holders.apply_holder_changes` replaces, each micro-batch reads its
newest version, and the same one when it is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.plans.topics import DECISION_TOPIC, txn_topic
from ledgerlens.schemas import ACCOUNT_HOLDERS, BANK_TXNS, POSTS_WITH_SOURCE
from ledgerlens.session import work_dir
from ledgerlens.sinks.tables import VersionedParquetTable
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.sources.topics import Topic
from ledgerlens.streaming import decisions as sd
from ledgerlens.streaming import overdrafts
from ledgerlens.streaming import posts as sp
from ledgerlens.streaming import topics as st
from ledgerlens.streaming.runner import AVAILABLE_NOW, EpochFolders, PinnedTable, run_to_end

_TXN_FIELDS = BANK_TXNS.fields
_HOLDER_FIELDS = ACCOUNT_HOLDERS.fields
DECIDED_SCHEMA = T.StructType([*_TXN_FIELDS, *_HOLDER_FIELDS, T.StructField("decision", T.StringType())])
ENRICHED_SCHEMA = T.StructType([*_TXN_FIELDS, *_HOLDER_FIELDS, T.StructField("batch_id", T.LongType())])
GRAIN_SCHEMA = T.StructType([*DECIDED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
COUNTS_SCHEMA = sd.COUNTS
AUTHOR_COUNTS_SCHEMA = T.StructType([T.StructField("nome", T.StringType()), T.StructField("n", T.LongType())])
TOPIC_DECIDED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("id", T.IntegerType()),
        *_TXN_FIELDS[1:],
        *_HOLDER_FIELDS,
        T.StructField("decision", T.StringType()),
    ]
)


def _holder_loader(spark: SparkSession, tables_dir: str, base: str, customers: VersionedParquetTable | None) -> sd.HolderLoader:
    """The customers for each micro-batch: the master, or the version of ``customers`` that the batch first saw."""
    if customers is not None:
        return PinnedTable(spark, customers, f"{base}/customer-versions")
    return lambda batch_id: read_table(spark, tables_dir, "account_holders")


def _txn_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "bank_txns", BANK_TXNS, max_files)


def decide_txns_file_stream(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Per-message decisions while bank_txns arrives as files; equals the batch job."""
    base = work_dir(spark, "decide-file-stream")
    out = EpochFolders(f"{base}/out")
    q = sd.decide_stream(_txn_stream(spark, tables_dir), _holder_loader(spark, tables_dir, base, customers), out, f"{base}/checkpoint", AVAILABLE_NOW)
    run_to_end(q)
    return out.read_all(spark, DECIDED_SCHEMA)


def decide_customer_grain(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Each message with its customer's combined text over its micro-batch."""
    base = work_dir(spark, "customer-grain")
    out = EpochFolders(f"{base}/out")
    q = sd.customer_grain_stream(_txn_stream(spark, tables_dir), _holder_loader(spark, tables_dir, base, customers), out, f"{base}/checkpoint", AVAILABLE_NOW)
    run_to_end(q)
    return out.read_all(spark, GRAIN_SCHEMA)


def enrich_stream_current_holders(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Messages joined, batch by batch, to the customers as they stand at that batch."""
    base = work_dir(spark, "enrich-current")
    out = EpochFolders(f"{base}/out")
    q = sd.enrich_current_stream(_txn_stream(spark, tables_dir), _holder_loader(spark, tables_dir, base, customers), out, f"{base}/checkpoint", AVAILABLE_NOW)
    run_to_end(q)
    return out.read_all(spark, ENRICHED_SCHEMA)


def decision_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running decision counts, complete mode; returns the last restatement."""
    base = work_dir(spark, "decision-counts-stream")
    out = EpochFolders(f"{base}/out")
    holders = read_table(spark, tables_dir, "account_holders")
    q = sd.decision_counts_stream(_txn_stream(spark, tables_dir), holders, out, f"{base}/checkpoint", AVAILABLE_NOW)
    run_to_end(q)
    return out.read_latest(spark, COUNTS_SCHEMA)


def overdraft_burst_alerts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Each customer's bursts of overdraft attempts, no more than 24 hours apart, for the account manager.

    Reads what is new in the transactions topic since the checkpoint in ``base`` (everything
    when new) and returns all bursts recorded there, the ones still open included.
    """
    base = base or work_dir(spark, "overdraft-bursts")
    out = EpochFolders(f"{base}/attempts")
    run_to_end(overdrafts.record_attempts(spark, txn_topic(tables_dir), out, f"{base}/checkpoint", AVAILABLE_NOW))
    return overdrafts.bursts(out.read_all(spark, overdrafts.ATTEMPTS), read_table(spark, tables_dir, "account_holders"))


def posts_per_author_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running post counts per author, update mode; returns every author's final count."""
    base = work_dir(spark, "posts-per-author-stream")
    out = EpochFolders(f"{base}/out")
    posts = stream_table(spark, tables_dir, "posts", POSTS_WITH_SOURCE)
    q = sp.author_counts_stream(posts, out, f"{base}/checkpoint", AVAILABLE_NOW)
    run_to_end(q)
    return sp.latest_counts(spark, out, AUTHOR_COUNTS_SCHEMA)


def run_topic_decisions(spark: SparkSession, tables_dir: str, base: str, trigger: dict | None = None, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Decide the transactions topic into ``base`` (checkpoint, decided rows,
    quarantine and the decisions topic log) and return all decided rows so far."""
    results = EpochFolders(f"{base}/decided")
    quarantine = EpochFolders(f"{base}/quarantine")
    decisions_topic = Topic(DECISION_TOPIC, log_dir=f"{base}/decisions_topic")
    q = st.decide_topic(
        spark,
        txn_topic(tables_dir),
        _holder_loader(spark, tables_dir, base, customers),
        decisions_topic,
        results,
        quarantine,
        f"{base}/checkpoint",
        trigger or AVAILABLE_NOW,
    )
    run_to_end(q)
    return results.read_all(spark, TOPIC_DECIDED_SCHEMA)


def decide_topic_stream(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """The topic decision stream over everything in the topic, with a fresh checkpoint."""
    return run_topic_decisions(spark, tables_dir, work_dir(spark, "topic-decisions"), customers=customers)


def replay_topic_decisions(spark: SparkSession, tables_dir: str, base: str | None = None, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Backfill: process every record available now from the checkpoint in ``base``
    (earliest offsets when new), then stop; the continuous stream can resume from the
    same checkpoint. Returns all decided rows recorded under ``base``."""
    return run_topic_decisions(spark, tables_dir, base or work_dir(spark, "topic-replay"), AVAILABLE_NOW, customers)
