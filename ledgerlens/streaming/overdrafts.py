"""Bursts of overdraft attempts, recorded while the transactions topic is read.

Each micro-batch records its attempts per customer and hour. An hour never spans two
bursts, so these few rows are all that bursts are made of, and it doesn't matter in which
batch or order the attempts arrive: late ones extend or join bursts, none is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.rules import STREAM
from ledgerlens.operators.topics import decode_records
from ledgerlens.sources.topics import Topic, stream_topic
from ledgerlens.streaming.runner import EpochFolders, start_foreach_batch

PAUSE_HOURS = 24
ATTEMPTS = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("largest_excess", T.DoubleType()),
    ]
)


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("attempts").alias("attempts"),
        F.max("largest_excess").alias("largest_excess"),
    )


def record_attempts(spark: SparkSession, source: Topic, out: EpochFolders, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start recording the topic's overdraft attempts in ``out``, each once across restarts."""
    records = stream_topic(spark, source).select("timestamp", "value")

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch).where("d.valid").select("timestamp", "d.*")
        attempts = decoded.where(STREAM.rule("O").matches() & F.col("id").isNotNull()).select(
            "id",
            F.date_trunc("hour", "timestamp").alias("hour"),
            F.col("timestamp").alias("first_at"),
            F.col("timestamp").alias("last_at"),
            F.lit(1).cast("long").alias("attempts"),
            (F.col("operation_value") - F.col("account_balance")).alias("largest_excess"),
        )
        out.write(_merged(attempts, "id", "hour"), batch_id)

    return start_foreach_batch(records, each, checkpoint, trigger)


def bursts(attempts: DataFrame, holders: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """One row per known customer and burst of recorded attempts.

    An attempt more than ``pause_hours`` after the customer's previous one starts a new burst.
    """
    hours = _merged(attempts, "id", "hour")
    in_time = Window.partitionBy("id").orderBy("hour")
    # Adding a day to a timestamp would follow the session's clock changes.
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_time))
    starts = F.coalesce(pause > pause_hours * 3_600_000_000, F.lit(True)).cast("int")
    numbered = hours.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(in_time))
    found = _merged(numbered, "id", "burst")
    joined = found.join(holders, found["id"] == holders["cod_cli"])
    return joined.select("cod_cli", "gerente_conta", "first_at", "last_at", "attempts", "largest_excess")
