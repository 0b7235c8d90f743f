"""Line deduplication that can be undone: lines found in many documents stay in one of them.

A line's key is the line without surrounding space, A-Z lower-cased, hashed to 128 bits.
``LineIndex`` holds three tables:

- ``references``: which document holds which key, one row each. It is exact, so counts stay
  right when documents are added twice or taken out again.
- ``common``: the keys found in ``min_documents`` or more documents, each with the document that
  keeps its line.
- ``filters``: per shard of the keys, a cuckoo filter of the common ones. There are as many shards
  as keep filters small. Documents being cleaned ask the filters first; only keys that may be
  common are looked up.

Adding documents appends their references; cleaning documents reads their own lines only.

Null and empty texts are one empty line. Documents without an id keep all their lines and
aren't counted; rows that share an id count as one document. Short keys are never common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.cuckoo import CuckooFilter
from ledgerlens.llm.frames import free_name, written

SPACE = b" \t\n\x0b\x0c\r"
#: Fewest shards, and most common keys that a shard holds when shards are chosen.
MIN_SHARDS = 64
SHARD_KEYS = 250_000
#: Most references that are brought together in one task to ask a filter.
GROUP_ROWS = 1_000_000
KEY = ["high", "low"]
REFERENCE = "doc_id long, high long, low long"
FILTER = "shard int, filter binary"


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    common: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int = 40
    min_documents: int = 5


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The 16-byte key of each line, or None for a line too short to be common."""
    keys = [line.strip(SPACE).lower() for line in (text or "").encode().split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in keys]


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    """Which document holds which key; more than once where rows share an id."""

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, key) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True) for key in set(line_keys(text, min_chars)) - {None}]
            keys = np.frombuffer(b"".join(key for _, key in found), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": np.array([i for i, _ in found], np.int64), "high": keys[:, 0], "low": keys[:, 1]})

    named = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return named.mapInPandas(held, REFERENCE)


def _common(references: DataFrame, min_documents: int) -> DataFrame:
    """Keys held by enough documents, with the document that keeps its line."""
    counted = references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
    return counted.filter(F.col("n") >= min_documents).drop("n")


def _shard(shards: int) -> F.Column:
    return F.pmod("high", F.lit(shards)).cast("int").alias("shard")


def _shards_for(common: DataFrame) -> int:
    return max(MIN_SHARDS, -(-common.count() // SHARD_KEYS))


def _filled(common: DataFrame, shards: int) -> DataFrame:
    """A new filter for each shard of the common keys."""

    def fill(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(np.unique(keys["low"].to_numpy()))
        return pd.DataFrame({"shard": keys["shard"].iloc[:1], "filter": [made.to_bytes()]})

    return common.select(_shard(shards), "low").groupBy("shard").applyInPandas(fill, FILTER)


def build(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> LineIndex:
    """The index of a document table."""
    references = written(_references(docs, min_chars).distinct(), "line-references")
    common = written(_common(references, min_documents), "common-lines")
    shards = _shards_for(common)
    return LineIndex(references, common, written(_filled(common, shards), "line-filters"), shards, min_chars, min_documents)


def add(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents; those it already holds change nothing."""
    found = written(_references(docs, index.min_chars).distinct(), "found-references")
    held = index.references.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    new = written(found.join(held, found.columns, "left_anti"), "new-references")
    return _changed(index, index.references.union(new), new)


def remove(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents named in the ``doc_id`` column: as if they had never been added."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return _changed(index, written(index.references.join(doc_ids, "doc_id", "left_anti"), "line-references"), gone)


def _changed(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """Recounts the touched keys only, and moves those that became or ceased to be common in or out of their filter.

    A filter that can't hold its new keys is built anew, and larger; all are once they need over twice as many shards.
    """
    keys = written(touched.select(*KEY).distinct(), "touched-lines")
    before = index.common.join(keys, KEY, "left_semi").select(*KEY)
    recounted = written(_common(references.join(keys, KEY, "left_semi"), index.min_documents), "recounted-lines")
    common = written(index.common.join(keys, KEY, "left_anti").unionByName(recounted), "common-lines")
    shards = _shards_for(common)
    if shards > 2 * index.shards:
        return LineIndex(references, common, written(_filled(common, shards), "line-filters"), shards, index.min_chars, index.min_documents)
    after, shards = recounted.select(*KEY), index.shards
    changes = after.exceptAll(before).withColumn("entered", F.lit(True)).union(before.exceptAll(after).withColumn("entered", F.lit(False)))

    def update(filters: pd.DataFrame, moved: pd.DataFrame) -> pd.DataFrame:
        shard = int((filters if len(filters) else moved)["shard"].iloc[0])
        entered, left = (np.unique(moved["low"][moved["entered"] == e].to_numpy()) for e in (True, False))
        if not len(filters):
            return pd.DataFrame({"shard": [shard], "filter": [CuckooFilter.of(entered).to_bytes()]})
        found = CuckooFilter.from_bytes(filters["filter"].iloc[0])
        found.remove(left)
        fits = found.add(entered)
        return pd.DataFrame({"shard": [shard], "filter": [found.to_bytes() if fits else None]})

    moved = changes.select(_shard(shards), "low", "entered").groupBy("shard")
    filters = written(index.filters.groupBy("shard").cogroup(moved).applyInPandas(update, FILTER), "line-filters")
    full = filters.filter("filter is null").select("shard")
    if not full.isEmpty():
        larger = _filled(common.withColumn("shard", _shard(shards)).join(full, "shard", "left_semi"), shards)
        filters = written(filters.filter("filter is not null").union(larger), "line-filters")
    return LineIndex(references, common, filters, shards, index.min_chars, index.min_documents)


def _may_be_common(index: LineIndex, references: DataFrame) -> DataFrame:
    """The references whose key passes its shard's filter.

    A shard with many references, such as one with a line that a third of all documents
    share, is dealt over as many tasks as it needs, each with a copy of the filter.
    """
    shard = _shard(index.shards)
    spread = references.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("parts"))
    spread = F.broadcast(spread)  # a row for each shard, so for SHARD_KEYS common keys
    asked = references.withColumn("shard", shard).join(spread, "shard")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).drop("parts")
    copies = index.filters.join(spread, "shard").select("shard", "filter", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def ask(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(filters) or not len(keys):
            return keys.iloc[:0][["doc_id", *KEY]]
        return keys[CuckooFilter.from_bytes(filters["filter"].iloc[0]).contains(keys["low"].to_numpy())][["doc_id", *KEY]]

    return asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(ask, REFERENCE)


def clean(docs: DataFrame, index: LineIndex, n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """``docs`` without the lines that another document keeps, and with two counts per document.

    All documents of ``docs`` must be in the index. The counts' names get underscores where ``docs`` has them.
    """
    min_chars = index.min_chars
    n_lines, n_dropped = free_name(docs, n_lines), free_name(docs, n_dropped)
    asked = written(_references(docs, min_chars), "asked-lines")
    dropped = _may_be_common(index, asked).join(index.common, KEY).filter("doc_id <> keeper")
    lists = dropped.groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("keys"))
    drops = free_name(docs, "drops")
    lists = lists.select(F.col("doc_id").alias(f"{drops}_id"), F.col("keys").alias(drops))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        out = []
        for text, rows in zip(texts, keys, strict=True):
            lines = (text or "").split("\n")
            if rows is None or not len(rows):
                out.append((text, len(lines), 0))
                continue
            gone = {np.array([row["high"], row["low"]], np.int64).tobytes() for row in rows}
            kept = [line for line, key in zip(lines, line_keys(text, min_chars), strict=True) if key not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(lists, docs["doc_id"] == lists[f"{drops}_id"], "left")
    new = free_name(joined, "rewritten")
    joined = joined.withColumn(new, rewrite("text", drops))
    columns = [F.col(f"{new}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.col(f"{new}.n_lines").alias(n_lines), F.col(f"{new}.n_dropped").alias(n_dropped))
