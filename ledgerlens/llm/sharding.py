"""Splitting documents into shards of nearly equal bytes, by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together. A size-weighted
sample of the keys gives the boundaries of many small key ranges, each sorted by one task.
Ranges that turn out overfull, such as one with a text that a third of all documents
share, are subdivided by document. The exact sizes of the ranges then say where every
document stands in the whole order, and a shard takes the next equal part of the bytes:
all documents whose middle lies in it.

A null text has no bytes. Repeated rows each get a place of their own, and rows without an
id are placed like any other. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import free_name, written
from ledgerlens.llm.ranges import range_of, splitters

#: Bytes that each row counts for beside its text.
ROW_BYTES = 8
#: Bytes of documents, and the fewest ranges for each shard, that one range aims at.
RANGE_BYTES = 256 << 20
RANGES_PER_SHARD = 8


def assign(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (from 0 in each shard, without gaps) of every document."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    rows = written(rows, "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = max(RANGES_PER_SHARD * shards, -(-total // RANGE_BYTES))
    points = splitters(rows, "key", F.col("size"), total, ranges)
    rows = rows.withColumn("range", range_of(F.col("key"), points))

    aim = max(1, total // ranges)
    parts = F.greatest(F.lit(1), F.ceil(F.sum("size") / (2 * aim))).cast("int")
    overfull = rows.groupBy("range").agg(parts.alias("parts"))
    rows = rows.join(overfull, "range").withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.col("parts")).cast("int"))
    rows = written(rows.drop("parts"), "document-ranges")

    sums = rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    before = sums.select("range", "part", (F.sum("bytes").over(Window.orderBy("range", "part")) - F.col("bytes")).alias("before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size")
    placed = rows.join(before, ["range", "part"])
    placed = placed.withColumn("at", F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.withColumn("shard", F.least(F.floor((F.col("at") + F.col("size") / 2) * F.lit(shards) / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
    placed = placed.withColumn("row", F.row_number().over(Window.partitionBy("range", "part", "shard").orderBy("at")))
    placed = written(placed.select("doc_id", "size", "text_crc32", "range", "part", "shard", "row"), "document-places")

    counts = placed.groupBy("shard", "range", "part").agg(F.max("row").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("range", "part")
    counts = counts.select("shard", "range", "part", (F.sum("n").over(earlier) - F.col("n")).alias("earlier"))
    slots = placed.join(counts, ["shard", "range", "part"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("row") - 1).cast("long").alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Writes the documents, all their columns, to one folder per shard under ``path``, which must not exist.

    Rows that share an id go to the shard of the first of them.
    """
    column = free_name(docs, "shard")
    places = assign(docs, shards).groupBy(F.col("doc_id").alias(f"{column}_id")).agg(F.min("shard").alias(column))
    placed = docs.join(places, docs["doc_id"].eqNullSafe(places[f"{column}_id"])).drop(f"{column}_id")
    placed.write.partitionBy(column).parquet(path)
