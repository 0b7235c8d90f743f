"""Topic records: decoding payloads, setting bad ones aside, and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import avro
from ledgerlens.schemas import TXN_RECORD

POSITION = ["partition", "offset"]


def decode_records(records: DataFrame, layout=TXN_RECORD) -> DataFrame:
    """Records with ``d``: the decoded struct (``d.valid`` false for a null or malformed
    payload). Decoding runs in Python over Arrow batches."""
    return records.withColumn("d", avro.decode(F.col("value"), layout))


def valid_rows(decoded: DataFrame, layout=TXN_RECORD) -> DataFrame:
    """Partition, offset and the decoded fields of records with a valid payload."""
    return decoded.where(F.col("d.valid")).select(*POSITION, *[F.col(f"d.{n}").alias(n) for n, _ in layout])


def quarantined(decoded: DataFrame) -> DataFrame:
    """Records whose payload is null or not one valid datum: partition, offset,
    timestamp and the payload unchanged."""
    return decoded.where(~F.col("d.valid")).select(*POSITION, "timestamp", "value")


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads (byte for byte) carried by two or more records, with copies and the
    first and last timestamp. Partial aggregation reduces each task's copies first."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") > 1)
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per partition: records, offset range and time range."""
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
