"""Streaming decisions over the transactions topic.

One plan per micro-batch: decode the Avro payloads (once, kept for the two outputs),
set aside null or malformed payloads with their partition and offset, join valid
messages to the customers as they stand, decide, record the decided rows and publish
one keyless 14-field Avro message per row. Before a batch is published, the offset at which
its messages will begin is noted, so a message log holds a replayed batch once; Kafka may hold
it twice. No message reaches the driver. The source
offsets live in the checkpoint, so a restart resumes where the last batch ended; an
available-now trigger processes everything there is and stops (a backfill) and the
continuous stream can then go on from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import avro
from ledgerlens.functions.rules import STREAM, Profile
from ledgerlens.operators.decisions import decide_txns
from ledgerlens.operators.topics import decode_records, quarantined, valid_rows
from ledgerlens.schemas import DECISION_RECORD, TXN_COLUMNS
from ledgerlens.sinks.topics import new_offset, publish
from ledgerlens.sources.topics import Topic, stream_topic
from ledgerlens.streaming.runner import EpochFolders, start_foreach_batch


def decide_topic(
    spark: SparkSession,
    source: Topic,
    load_holders: Callable[[int], DataFrame],
    decisions_topic: Topic,
    results: EpochFolders,
    quarantine: EpochFolders,
    checkpoint: str,
    trigger: dict | None = None,
    profile: Profile = STREAM,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the topic decision stream: decode, set bad payloads aside, join customers as they stand, decide, record and publish each micro-batch."""
    records = stream_topic(spark, source, max_per_trigger).select("partition", "offset", "timestamp", "value")
    offsets = EpochFolders(f"{results.root}/published")

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantine.write(quarantined(decoded), batch_id)
            decided = decide_txns(valid_rows(decoded), load_holders(batch_id), profile, txn_columns=["partition", "offset", *TXN_COLUMNS])
            results.write(decided, batch_id)
        finally:
            decoded.unpersist()
        written = results.read_batch(batch.sparkSession, batch_id)
        values = avro.with_encoded(written.where(avro.encodable(DECISION_RECORD)), DECISION_RECORD)
        offsets.write(written.sparkSession.createDataFrame([(new_offset(),)], "first_offset long"), batch_id)
        publish(values, decisions_topic, first_offset=offsets.read_batch(written.sparkSession, batch_id).first()[0])

    return start_foreach_batch(records, each, checkpoint, trigger)


def print_decision_topic(
    spark: SparkSession, topic: Topic, checkpoint: str, trigger: dict | None = None, rows_per_batch: int = 20
) -> StreamingQuery:
    """Decode the decisions topic from its earliest offset and print each micro-batch of
    decided rows to the console (a consumer for checking what was published)."""
    records = stream_topic(spark, topic)
    rows = decode_records(records, DECISION_RECORD)
    decoded = rows.where("d.valid").select("d.*").drop("valid")
    writer = (
        decoded.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", rows_per_batch)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
