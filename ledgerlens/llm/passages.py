"""Removal of passages that occur more than once, anywhere in the documents.

A window is ``window`` consecutive words of a document. Every word covered by a window
whose words also start elsewhere is removed, all copies alike.

Searching every document in an index of every other would grow with the square of the
corpus, so equal windows are first brought to the same shard. Each window is known by its
anchor, the run of ``ANCHOR`` words in it with the smallest hash; successive windows mostly
share one, and together they form a segment. Only anchors that occur twice go on. Segments
equal as a whole are repeated, whatever they hold. The different segments of an anchor, as
at the edges of a shared passage or around an edit, go to the anchor's shard. There a
compressed FM-index of the segments finds, by backward search, which windows of each
segment occur in another. An anchor with very many different segments is settled window
by window instead, so no shard outgrows its task.

Null texts have no words. Repeated rows are copies of each other, ids or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.fm_index import FmIndex
from ledgerlens.llm.frames import free_name, written

WINDOW = 35
ANCHOR = 8
#: Segments in one shard's index, and the most different segments of one anchor that it takes.
SHARD_SEGMENTS, CROWD = 16_000, 16_000
BREAK = re.compile(rb"([\x20\x09-\x0D]+)")
_BASE = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(29)
RUN = "row long, at long, anchor long, segment long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


def _grams(words: np.ndarray) -> np.ndarray:
    """A hash of each run of ``ANCHOR`` words, by doubling."""
    step = 1
    while step < ANCHOR:
        words = _mix(words[:-step] * np.uint64(3) ^ words[step:])
        step *= 2
    return words


def segments(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, anchor and whole hash of each segment of a text's word hashes.

    A place packs the segment's first window, its number of windows and where its anchor begins.
    """
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    grams = _grams(words)
    low, place, width = grams, np.arange(len(grams)), 1
    while width < window - ANCHOR + 1:  # the leftmost smallest among more and more neighbours
        step = min(width, window - ANCHOR + 1 - width)
        later = low[step:] < low[:-step]
        low, place = np.where(later, low[step:], low[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    counts = np.diff(np.r_[starts, len(place)])
    sums = np.r_[np.uint64(0), np.cumsum(words * _powers(_BASE, len(words) - 1), dtype=np.uint64)]
    whole = (sums[starts + counts + window - 1] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(words))[starts]
    places = starts << 16 | counts << 8 | (place[starts] - starts)
    return places, low[starts].view(np.int64), (_mix(whole) + counts.astype(np.uint64)).view(np.int64)


def _runs(docs: DataFrame, window: int) -> DataFrame:
    """Every segment: its text's row, its place ``at``, its anchor and its hash."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                words = text.encode().split()
                places, anchors, whole = segments(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), window)
                found.append((np.full(len(places), row), places, anchors, whole))
            yield pd.DataFrame(dict(zip(["row", "at", "anchor", "segment"], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return docs.mapInPandas(cut, RUN)


def _search(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Of the single segments of one shard, the windows that also occur in another segment."""
    length = window - ANCHOR + 1
    numbers: dict[object, int] = {}
    text, starts, owner = [], [], []
    places = rows["at"].to_numpy()
    counts = (places >> 8 & 255) * rows["single"].to_numpy()
    for i, (anchor, words, at, count) in enumerate(zip(rows["anchor"], rows["words"], places & 255, counts, strict=True)):
        split = words.split(" ")
        starts += range(len(text), len(text) + count)
        owner += [i] * count
        # The anchor is one symbol, so windows match only around the same anchor.
        text += [numbers.setdefault(symbol, len(numbers)) for symbol in (*split[:at], anchor, *split[at + ANCHOR :], None)]
    starts, owner = np.array(starts, np.int64), np.array(owner, np.int64)
    found = FmIndex(np.array(text, np.int64), len(numbers), length).repeated(starts, length)
    first = np.r_[0, np.flatnonzero(np.diff(owner)) + 1] if len(owner) else owner
    within = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
    at = (places >> 16)[owner] + within
    return pd.DataFrame({"row": rows["row"].to_numpy()[owner[found]], "at": at[found] << 16 | 1 << 8})


def _with_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The wanted segments with their words, joined by spaces."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, text, places in zip(batch["row"], batch["text"], batch["wanted"], strict=True):
                words = text.encode().split()
                for one in places:
                    start, count = one["at"] >> 16, one["at"] >> 8 & 255
                    found.append((row, one["at"], one["anchor"], one["single"], one["crowded"], b" ".join(words[start : start + count + window - 1]).decode()))
            yield pd.DataFrame(found, columns=["row", "at", "anchor", "single", "crowded", "words"])

    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("at", "anchor", "single", "crowded")).alias("wanted"))
    texts = docs.join(lists, "row").dropDuplicates(["row"])
    return texts.mapInPandas(read, "row long, at long, anchor long, single boolean, crowded boolean, words string")


def _settle_crowded(segments: DataFrame, window: int) -> DataFrame:
    """Repeated windows of segments, by the exact words of each window."""
    words = F.split("words", " ")
    at = F.explode(F.sequence(F.lit(0), F.shiftright("at", 8).bitwiseAND(F.lit(255)).cast("int") - 1))
    windows = segments.select("row", "at", "single", words.alias("words"), at.alias("within"))
    key = F.sha2(F.array_join(F.slice("words", F.col("within") + 1, F.lit(window)), " "), 256)
    windows = windows.select("row", (F.shiftright("at", 16) + F.col("within")).alias("start"), "single", key.alias("key"))
    twice = windows.groupBy("key").count().filter("count > 1")
    return windows.filter("single").join(twice, "key").select("row", F.shiftleft("start", 16).bitwiseOR(F.lit(1 << 8)).alias("at"))


def repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places of repeated windows in ``docs``, which has a ``row`` for each text: (row, at), without repeats."""
    runs = written(_runs(docs, window), "segments")
    # As a table of its own it lets the join below split an anchor that very many texts share.
    twice = written(runs.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated-anchors")
    runs = written(runs.join(twice, "anchor"), "repeated-segments")

    kinds = written(runs.groupBy("anchor", "segment").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at")).alias("one")), "distinct-segments")
    equal = runs.join(kinds.filter("n > 1"), ["anchor", "segment"], "left_semi").select("row", "at")

    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("fewest")).filter("kinds > 1 and fewest = 1")
    wanted = kinds.join(several, "anchor").select("one.row", "one.at", "anchor", (F.col("n") == 1).alias("single"), (F.col("kinds") > CROWD).alias("crowded"))
    wanted = written(_with_words(docs, wanted, window), "differing-segments")
    shards = max(1, -(-wanted.count() // SHARD_SEGMENTS))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    searched = wanted.filter("not crowded").groupBy(shard).applyInPandas(lambda rows: _search(rows, window), "row long, at long")
    return equal.union(searched).union(_settle_crowded(wanted.filter("crowded"), window)).distinct()


def remove_repeats(docs: DataFrame, window: int = WINDOW, n_words: str = "n_words", n_removed: str = "n_removed") -> DataFrame:
    """``docs`` without the words of repeated windows, and with two counts per document.

    Words that stay keep the white space after them. The counts' names get underscores
    where ``docs`` has them.
    """
    n_words, n_removed, row, places, new = (free_name(docs, name) for name in (n_words, n_removed, "row", "places", "new"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def rewrite(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(texts, found, strict=True):
            data = (text or "").encode()
            if places is None or not len(places):
                out.append((text, len(data.split()), 0))
                continue
            parts = BREAK.split(data.strip(b" \t\n\x0b\x0c\r"))
            edges = np.zeros(len(parts) // 2 + 2, np.int64)
            starts, counts = np.asarray(places) >> 16, np.asarray(places) >> 8 & 255
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts + window - 1, -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            out.append((b"".join(b"".join(parts[2 * i : 2 * i + 2]) for i in kept).decode(), len(edges) - 1, len(edges) - 1 - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    marks = repeats(keyed.filter("text is not null").select(F.col(row).alias("row"), "text"), window)
    marks = marks.groupBy(F.col("row").alias(row)).agg(F.collect_list("at").alias(places))
    joined = keyed.join(marks, row, "left").withColumn(new, rewrite("text", places))
    columns = [F.col(f"{new}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.col(f"{new}.n_words").alias(n_words), F.col(f"{new}.n_removed").alias(n_removed))
