"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where more than half of the text's shingle hashes have it.
Documents link when their fingerprints differ in at most ``max_bits`` bits, and a group is
everything reachable over links, so its members can differ in more.

Finding the links: equal fingerprints are one node. A fingerprint is cut into
``max_bits + 1`` bands; two that link agree in one band at least, so only nodes that share
a band are compared. Crowded bands are cut again, which keeps every link. Within a band,
each node has its Hamming distances to fixed pivots; nodes whose distance to any pivot
differs by more than ``max_bits`` can't link, and only the rest are compared bit by bit.
Each band yields a spanning forest of its links, not all pairs.

Null and empty texts have fingerprint zero. Documents without an id link no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.frames import free_name, written

BITS = 64
PIVOTS = np.random.default_rng(42).integers(0, 2**64, 16, np.uint64, endpoint=False)
#: Most nodes that are compared within one band value before the band is cut again.
CROWD = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of ``shingle``-word runs, A-Z lower-cased, hashed by XXH64 with seed 42."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprint(docs: DataFrame, name: str, shingle: int = 3) -> DataFrame:
    """``docs`` with its fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, of("text"))


def _grow(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among one band value's fingerprints, as positions."""
    to_pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    rest, reached, links = np.arange(len(prints)), [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        near = np.abs(to_pivots[rest] - to_pivots[at]).max(1, initial=0) <= max_bits
        near[near] = np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits
        if near.any():
            links += [(at, other) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def _links_within(banded: DataFrame, max_bits: int) -> DataFrame:
    """The links among fingerprints that share a band value; at most ``CROWD`` of them meet."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in (*batches, None):
            rows = held if batch is None else pd.concat([held, batch])
            if rows is None or not len(rows):
                continue
            band, prints = rows["band"].to_numpy(), rows["print"].to_numpy()
            edges = np.flatnonzero(np.diff(band)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(band)]
            if batch is not None:  # the last value may go on in the next batch
                held, starts, ends = rows.iloc[starts[-1] :], starts[:-1], ends[:-1]
            several = ends - starts > 1
            links = [(a + i, a + j) for a, b in zip(starts[several], ends[several], strict=True) for i, j in _grow(prints[a:b].view(np.uint64), max_bits)]
            pairs = prints[np.array(links, np.int64).reshape(-1, 2)]
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return banded.repartition("band").sortWithinPartitions("band").select("band", "print").mapInPandas(link, "a long, b long")


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> BITS - 1 else mask


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect every two of the distinct ``print`` values that differ in at most ``max_bits`` bits."""
    uncut = [2**BITS - 1]
    rows = prints.select("print", F.lit(_signed(uncut[0])).alias("free"), F.lit(0).cast("long").alias("band"))
    found = None
    while True:
        cuts = []
        for free in uncut:
            places = [i for i in range(BITS) if free >> i & 1]
            parts = [sum(1 << i for i in part.tolist()) for part in np.array_split(np.array(places, int), max_bits + 1)]
            cuts += [(free, part, free & ~part) for part in parts]
        uncut = list({free for _, _, free in cuts})
        table = prints.sparkSession.createDataFrame([tuple(map(_signed, cut)) for cut in cuts], "free long, part long, left long")
        band = F.xxhash64("band", "part", F.col("print").bitwiseAND(F.col("part")))
        rows = rows.join(F.broadcast(table), "free").select("print", F.col("left").alias("free"), band.alias("band"))
        rows = written(rows, "bands")
        crowded = written(rows.groupBy("band").count().filter(F.col("count") > CROWD).select("band"), "crowded-bands")
        links = _links_within(rows.join(crowded, "band", "left_anti"), max_bits)
        found = links if found is None else found.union(links)
        if crowded.isEmpty():
            return found
        rows = rows.join(crowded, "band", "left_semi")


def groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest id of its group."""
    named = written(add_fingerprint(docs.select("doc_id", "text"), "print", shingle).select("doc_id", "print"), "fingerprints")
    nodes = named.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first"))
    nodes = written(nodes, "distinct-fingerprints")
    tied = components(near_links(nodes, max_bits))
    nodes = nodes.join(tied.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named_groups = nodes.join(smallest, "component").select("print", "component_id")
    return named.join(named_groups, "print", "left").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each group, one row of it; and all documents without an id."""
    found = groups(docs, shingle, max_bits)
    first = found.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))
