"""Publishing keyless messages to a topic: Kafka, or a Parquet message log.

A message log is a folder of Parquet files with Kafka's record columns; it stands in
for a broker where none is reachable and keeps the same reader code.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import path_exists
from ledgerlens.sources.topics import Topic, read_topic


def _messages(df: DataFrame, value: str, topic: Topic) -> DataFrame:
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(value).alias("value"), F.lit(topic.name).alias("topic"))


def _logged(messages: DataFrame, first_offset: int) -> DataFrame:
    """Messages with the place and time that a broker would give them.

    A task's messages form one partition. Offsets count on from ``first_offset``, by default
    the clock's nanoseconds, so they keep rising from one publishing to the next and, as a broker's may, leave gaps.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return messages.select(
        "*",
        F.spark_partition_id().alias("partition"),
        (F.lit(first_offset) + row_in_task).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(df: DataFrame, topic: Topic, value: str = "value", first_offset: int | None = None) -> None:
    """Publish one keyless message per row, appending to the topic.

    Delivery to Kafka is at least once: a replayed micro-batch publishes again. A message log
    takes a batch once when it comes with the ``first_offset`` noted for it before it was first
    published (see :func:`new_offset`): a replay finds that offset in the log and adds nothing.
    """
    messages = _messages(df, value, topic)
    if topic.servers:
        writer = messages.write.format("kafka").options(**dict(topic.options))
        writer.option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name).save()
        return
    spark = df.sparkSession
    if first_offset is not None and path_exists(spark, topic.log_dir):
        if not read_topic(spark, topic).where(F.col("offset") == first_offset).isEmpty():
            return
    _logged(messages, new_offset() if first_offset is None else first_offset).write.mode("append").parquet(topic.log_dir)


def new_offset() -> int:
    """An offset above all that message logs hold so far."""
    return time.time_ns()
