"""Reading topics: Kafka, or a Parquet message log with Kafka's record columns.

Only ``value`` carries data; the key is never set. Each record keeps its partition and
offset, which identify it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import TOPIC_RECORDS


@dataclass(frozen=True)
class Topic:
    """A Kafka topic (``servers`` set) or a message log folder (``log_dir`` set).

    ``log_dir`` may be a pattern when the log is only read. ``options`` are connection
    settings, such as a login, for reading and publishing alike.
    """

    name: str
    servers: str | None = None
    log_dir: str | None = None
    options: tuple[tuple[str, str], ...] = ()

    def _log_reader(self, reader):
        return reader.schema(TOPIC_RECORDS)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All records currently in the topic, from the earliest offsets."""
    if topic.servers:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        for k, v in topic.options:
            reader = reader.option(k, v)
        return reader.load()
    return topic._log_reader(spark.read).parquet(topic.log_dir)


def stream_topic(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream, from the earliest offsets on a fresh checkpoint and from
    the saved offsets after a restart."""
    if topic.servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for k, v in topic.options:
            reader = reader.option(k, v)
        return reader.load()
    reader = topic._log_reader(spark.readStream)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(topic.log_dir)
