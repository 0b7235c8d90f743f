"""Stretches of text that repeat a few words over and over.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are equal) that is
at least ``REPEATS`` periods and ``LEAST`` words long and can't be made longer on either side.

Within a run, at least ``(REPEATS - 1) * p`` words in a row equal the word ``p`` further on.
So for periods from a power of two up to the next, every run holds two equal word sequences
of a known length, a period apart. Those sequences are indexed by length. A pair of neighbouring
places of one sequence is a seed, which is extended to both sides while the words agree. A
table of how far each period has been covered keeps a run from being extended again.

Sequences are at least as long as the period, so neighbouring places suffice: nothing in a run
comes again sooner than after its smallest period. Each size of sequence is built from the one
before, and only from places where that came twice, so most texts are settled after one or two,
and a text of one repeated word takes little more than linear time.

Null and empty texts have no words and no runs. Texts are searched whole, whatever their length,
and each by itself, so repeated rows are treated alike.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: The fewest periods and the fewest words of a run.
REPEATS, LEAST = 4, 6
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the start of both are equal."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = np.flatnonzero(a[at : min(at + step, end)] != b[at : min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return end


def _names(sequences: np.ndarray, gap: int, places: np.ndarray) -> np.ndarray:
    """New names for the sequences that join the one at each place and the one ``gap`` further on; -1 elsewhere or where a name comes once."""
    _, name, times = np.unique(sequences[places] << 32 | sequences[places + gap], return_inverse=True, return_counts=True)
    names = np.full(len(sequences), -1, np.int64)
    names[places] = np.where(times[name] > 1, name, -1)
    return names


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a text's word numbers, by start, then period."""
    found = []
    if len(words) < LEAST:
        return found
    period, size = 1, REPEATS - 1
    names = words
    for _ in range(size - 1):
        names = _names(names, 1, np.flatnonzero((names[:-1] >= 0) & (names[1:] >= 0)))
    while REPEATS * period <= len(words):
        places = np.flatnonzero(names >= 0)
        if not len(places):
            break
        order = places[np.argsort(names[places], kind="stable")]
        lags = np.diff(order)
        seeds = (names[order[1:]] == names[order[:-1]]) & (lags >= period) & (lags < 2 * period)
        at = np.argsort(order[:-1][seeds])
        covered: dict[int, int] = {}
        for seed, lag in zip(order[:-1][seeds][at].tolist(), lags[seeds][at].tolist(), strict=True):
            if seed < covered.get(lag, 0):
                continue
            start = seed - _agree(words[:seed][::-1], words[: seed + lag][::-1])
            covered[lag] = seed + _agree(words[seed:], words[seed + lag :])
            length = covered[lag] + lag - start
            if length >= max(LEAST, REPEATS * lag):
                found.append((start, length, lag))
        names = _names(names, size, np.flatnonzero((names[:-size] >= 0) & (names[size:] >= 0)))
        period, size = 2 * period, 2 * size
    return sorted(found, key=lambda run: (run[0], run[2]))


def kept(n_words: int, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each word stays when every run is cut down to its first period."""
    edges = np.zeros(n_words + 1, np.int64)
    for start, length, period in found:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


@F.arrow_udf(StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
def collapse(texts: pa.Array) -> pa.Array:
    """The ``runs`` of a text, and the text ``collapsed``: without what repeats a run's first period, its words joined by single spaces."""
    ends, flat, collapsed = [0], [], []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        numbers: dict[bytes, int] = {}
        found = runs(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words)))
        flat += found
        ends.append(len(flat))
        if found:
            edges = np.flatnonzero(np.diff(np.r_[False, kept(len(words), found), False]))
            words = [word for start, end in list(pairwise(edges))[::2] for word in words[start:end]]
        collapsed.append(b" ".join(words).decode())
    columns = [pa.array(column, pa.int64()) for column in zip(*flat, strict=True)] or [pa.array([], pa.int64())] * 3
    every = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=RUN.names))
    return pa.StructArray.from_arrays([every, pa.array(collapsed, pa.string())], names=["runs", "collapsed"])
