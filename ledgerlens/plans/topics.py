"""Transactions topic and JSON envelope jobs.

The transactions topic is read from ``txn_topic`` in the tables folder: a message log
with Kafka's record columns (see :mod:`ledgerlens.sources.topics`). Payloads are bare
Avro datums of the six-field transaction record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import avro
from ledgerlens.functions.rules import STREAM
from ledgerlens.operators import decisions, topics
from ledgerlens.plans import transactions
from ledgerlens.schemas import DECISION_RECORD, TXN_COLUMNS, TXN_RECORD
from ledgerlens.session import work_dir
from ledgerlens.sinks import outcomes
from ledgerlens.sinks.tables import VersionedParquetTable
from ledgerlens.sinks.topics import publish
from ledgerlens.sources import envelopes
from ledgerlens.sources.tables import read_table, table_pattern
from ledgerlens.sources.topics import Topic, read_topic

TXN_TOPIC = "bank.txn.events"
DECISION_TOPIC = "bank.txn.decisions"

# Why messages and elements are set aside.
INVALID_ELEMENT, NO_PAYLOAD, UNDECODABLE = "invalid_element", "no_payload", "undecodable"


def txn_topic(tables_dir: str) -> Topic:
    """The transactions topic as held in the tables folder."""
    return Topic(TXN_TOPIC, log_dir=table_pattern(tables_dir, "txn_topic"))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the transactions topic."""
    return read_topic(spark, txn_topic(tables_dir))


def decode_txn_topic(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Partition, offset and the six decoded fields of every valid payload.

    Each payload is decoded once, into ``folder``, by default under the session's checkpoint
    folder. Null and undecodable payloads are kept there with their place."""
    decoded = topics.decode_records(topic_records(spark, tables_dir))
    refused = F.when(~F.col("d.valid"), F.when(F.col("value").isNull(), F.lit(NO_PAYLOAD)).otherwise(F.lit(UNDECODABLE)))
    fields = (F.when(F.col("d.valid"), F.col(f"d.{name}")).alias(name) for name in TXN_COLUMNS)
    as_received = (F.when(~F.col("d.valid"), F.col(c)).alias(c) for c in ("timestamp", "value"))
    rows = decoded.select(*topics.POSITION, *fields, *as_received, refused.alias("refused"))
    stored = outcomes.store(rows, F.col("refused"), folder or work_dir(spark, "decoded-topic"), rows.columns[:-1])
    return stored.usable().select(*topics.POSITION, *TXN_COLUMNS)


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload is null or not exactly one valid transaction datum."""
    return topics.quarantined(topics.decode_records(topic_records(spark, tables_dir)))


def duplicate_topic_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads carried by two or more records, with copies and first and last time."""
    return topics.duplicate_payloads(topic_records(spark, tables_dir))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and time range."""
    return topics.offset_ranges(topic_records(spark, tables_dir))


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A field name that comes twice is valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, "txn_envelopes")


def _outcome() -> Column:
    """Why a document, or an element of a readable one, makes no message; null for those that do."""
    complete = F.col("element_valid") & F.col("agency").isNotNull() & F.col("date").isNotNull()
    return F.coalesce("reason", F.when(~complete, F.lit(INVALID_ELEMENT)))


def unwrap_txn_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per valid element of every valid envelope document."""
    rows = envelopes.elements(_envelopes(spark, tables_dir))
    return rows.where("element_valid").select("doc_id", "position", *TXN_COLUMNS)


def bad_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are not JSON or have no top-level 'customers' array."""
    docs = envelopes.parse_documents(_envelopes(spark, tables_dir))
    return docs.where(F.col("reason").isNotNull()).select("doc_id", "file_name", "reason")


def invalid_envelope_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of valid documents that break the record's rules: doc_id and position."""
    rows = envelopes.elements(_envelopes(spark, tables_dir), keep=["doc_id", "file_name"])
    return rows.where(~F.col("element_valid")).select("doc_id", "file_name", "position")


def decide_envelope_txns(spark: SparkSession, tables_dir: str, folder: str | None = None, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Envelope transactions decided as the topic consumer would: elements with an
    agency and a date, joined to customers, stream profile.

    The documents are read once, into ``folder``, by default under the session's checkpoint
    folder. Unreadable documents and invalid elements are kept there by reason."""
    rows = envelopes.contents(_envelopes(spark, tables_dir))
    read = outcomes.store(rows, _outcome(), folder or work_dir(spark, "envelope-elements"))
    holders = transactions.holders(spark, tables_dir, customers)
    return decisions.decide_txns(read.usable(), holders, STREAM, txn_columns=["doc_id", "position", *TXN_COLUMNS])


def envelope_messages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> outcomes.Outcomes:
    """doc_id, position and the Avro value of every publishable envelope element, and what
    was set aside, all stored in ``folder`` by one pass over the documents."""
    rows = envelopes.contents(_envelopes(spark, tables_dir)).withColumn("refused", _outcome())
    encoded = avro.with_encoded(rows, TXN_RECORD, keep=["doc_id", "position", "refused"])
    return outcomes.store(encoded, F.col("refused"), folder or work_dir(spark, "envelope-messages"), ["doc_id", "position", "value"])


def publish_envelopes_to_topic(spark: SparkSession, tables_dir: str, target: Topic | None = None, folder: str | None = None) -> DataFrame:
    """Publish one keyless Avro message per valid envelope element and return what was
    published (doc_id, position, value). Without a target, messages go to a message
    log under the session's checkpoint folder."""
    target = target or Topic(TXN_TOPIC, log_dir=work_dir(spark, "published-envelopes"))
    messages = envelope_messages(spark, tables_dir, folder).usable()
    publish(messages, target)
    return messages


def decision_messages(decided: DataFrame) -> DataFrame:
    """The 14-field Avro value of each decided row that fits the record."""
    return avro.with_encoded(decided.where(avro.encodable(DECISION_RECORD)), DECISION_RECORD)


def read_decision_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Decode the decisions topic from its earliest offset into rows of the 14 fields."""
    records = read_topic(spark, topic)
    decoded = topics.decode_records(records, DECISION_RECORD)
    return decoded.where(F.col("d.valid")).select(*[F.col(f"d.{n}").alias(n) for n, _ in DECISION_RECORD])


# ------------------------------------------------------------------ reference SQL

TOPIC_OFFSET_RANGES_SQL = """
SELECT partition, COUNT(*) AS records, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM txn_topic GROUP BY partition
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, COUNT(*) AS copies, MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp
FROM txn_topic WHERE value IS NOT NULL GROUP BY value HAVING COUNT(*) > 1
"""
