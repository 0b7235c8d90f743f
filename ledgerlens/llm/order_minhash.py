"""Document fingerprints that follow edit distance: Order MinHash.

A text's characters form overlapping runs of ``k``, so that texts with and without spaces
are treated alike; white space counts as one space. Equal runs are numbered as they occur,
so that a run that comes twice counts twice. Each hash function picks the few smallest of the numbered
runs, puts them back in text order and hashes the tuple. Two texts agree in a function's
hash when they share its runs in the same order, so moved passages lower the likeness,
which plain MinHash would not notice. The likeness of two fingerprints is the share of
functions that agree.

A text with fewer characters than ``k`` is one run. Texts without words share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ledgerlens.llm.frames import free_name
from ledgerlens.llm.ranges import range_of, splitters

FUNCTIONS, PICKED, RUN = 64, 2, 5
#: Bytes of text with which one task lays documents beside their next, and the most tasks; beyond them, tasks take more.
RANGE_BYTES, MOST_RANGES = 32 << 20, 50_000
#: Bytes that each row counts for beside its text.
ROW_BYTES = 8
#: Hashes computed at once; few enough to stay in the processor's cache.
CELLS = 1 << 16
LOWEST = -(2**63)
_ODD = np.random.default_rng(7).integers(0, 2**31, FUNCTIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)


def sketch(text: str | None, k: int = RUN) -> np.ndarray:
    """The 16-bit tuple hash of each function."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(FUNCTIONS, np.uint16)
    letters = np.frombuffer(b" ".join(words).decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs = letters[: max(1, len(letters) - k + 1)]
    for i in range(1, min(k, len(letters))):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + letters[i : len(runs) + i]
    runs = _mix(runs)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.r_[True, ordered[1:] != ordered[:-1]]
    places = np.arange(len(runs))
    seen = np.empty(len(runs), np.uint64)
    seen[order] = places - np.maximum.accumulate(np.where(starts, places, 0))
    numbered = _mix(runs + seen * np.uint64(0x9E3779B97F4A7C15))
    short = (numbered >> _SHIFT).astype(np.uint32)[None, :]
    picked = np.empty((PICKED, FUNCTIONS), np.int64)
    step = max(1, CELLS // len(short[0]))
    for start in range(0, FUNCTIONS, step):
        odd = _ODD[start : start + step, None]
        ranks = short * odd
        ranks ^= ranks >> np.uint32(15)
        ranks *= odd
        for row in picked:
            row[start : start + step] = least = ranks.argmin(axis=1)
            ranks[np.arange(len(least)), least] = np.uint32(2**32 - 1)
    picked.sort(axis=0)
    found = _ODD.astype(np.uint64)
    for row in picked:
        found = _mix(found + numbered[row])
    return (found >> np.uint64(48)).astype(np.uint16)


@F.pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text, two bytes for each function."""
    return pd.Series([sketch(text).tobytes() for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of functions that agree, from 0 to 1."""
    a, b = (np.frombuffer(b"".join(side), np.uint16).reshape(-1, FUNCTIONS) for side in (left, right))
    return pd.Series((a == b).mean(axis=1))


def with_next(docs: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Each document with ``next_<column>`` of the one that follows by ``doc_id``; the first follows the last.

    Ranges of ids with about equally many bytes are laid out by one task each. A range's first document is also sent to
    the range before, so no task needs more than its own range. Rows without an id come
    first; rows that share one are ordered by text.
    """
    columns = list(columns)
    key, place = free_name(docs, "key"), free_name(docs, "place")
    docs = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)))
    weights = docs.select(F.col(key), (F.octet_length(F.coalesce("text", F.lit(""))) + ROW_BYTES).alias("bytes"))
    total, first = weights.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.min(key)).first()
    points = splitters(weights, key, F.col("bytes"), total, min(MOST_RANGES, -(-total // RANGE_BYTES) or 1))
    points = points[points > first] if total else points
    own, before = range_of(F.col(key), points), range_of(F.greatest(F.col(key), F.lit(LOWEST + 1)) - 1, points)
    places = F.array_compact(
        F.array(
            F.struct(own.alias("range"), F.lit(False).alias("guest")),
            F.when(before < own, F.struct(before.alias("range"), F.lit(True).alias("guest"))),
            F.when(F.col(key) == F.lit(first), F.struct(F.lit(len(points)).alias("range"), F.lit(True).alias("guest"))),
        )
    )
    laid = docs.withColumn(place, F.explode(places)).repartitionById(len(points) + 1, F.col(f"{place}.range"))
    beside = Window.partitionBy(f"{place}.range").orderBy(f"{place}.guest", key, "text")
    laid = laid.select("*", *(F.lead(c).over(beside).alias(free_name(docs, f"next_{c}")) for c in columns))
    return laid.filter(~F.col(f"{place}.guest")).drop(key, place)
