"""Packing of tokenised documents into training windows of several context sizes.

Each document is encoded and followed by an end token. It fills as many of the longest
windows as it can alone; the rest goes to the smallest context size that holds it. Every
size is packed from its longest piece down: the space left in a window takes the longest
whole pieces of this and shorter sizes that fit, and then part of one more, so windows are
full and texts are cut only at a window's end. Windows are dealt to steps so that each
step trains on nearly as many tokens, with long and short contexts alike. A task deals the
windows of several steps at a time and keeps enough for its last ones, so only a task with
fewer tokens than a few steps makes steps that are much smaller or larger.

All of it happens inside the tasks that read the documents, without a shuffle. A task
leaves at most one window unfilled. Windows depend on how the input is split into tasks,
so read it from files, which a retried task reads alike. A null or empty text is only its
end token. Rows are packed one by one, so repeated rows are each packed.
"""

from __future__ import annotations

import heapq
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.word_encoder import WordEncoder

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 19
#: Fewest steps that windows are dealt to at a time; no step is then over a tenth off.
STEPS_AT_ONCE = 5
ID_BYTES = 4

#: Tokens, document (numbered within the task), first token.
Piece = tuple[int, int, int]
PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long"
COLUMNS = ["doc_id", *(column.split()[0] for column in PIECE.split(", "))]


class _Pool:
    """Pieces (length, document, start) that wait for a window, by context size and length."""

    def __init__(self, contexts: tuple[int, ...]) -> None:
        self.tiers = [(size, []) for size in contexts]

    def put(self, piece: Piece) -> None:
        insort(next(tier for size, tier in self.tiers if piece[0] <= size), piece)

    def documents(self) -> set[int]:
        return {document for _, tier in self.tiers for _, document, _ in tier}

    def windows(self, last: bool) -> list[tuple[int, list[Piece]]]:
        """Full windows (context size, pieces), longest first. What can't fill one waits, unless this is the last call."""
        made = []
        for level in reversed(range(len(self.tiers))):
            size, tier = self.tiers[level]
            while tier:
                window, gap = self._fill(level)
                if gap and not last:
                    for piece in window:
                        self.put(piece)
                    return made
                made.append((size, window))
        return made

    def _fill(self, level: int) -> tuple[list[Piece], int]:
        """A window of the longest piece of a context size, and the tokens it lacks."""
        size, tier = self.tiers[level]
        window = [tier.pop()]
        gap = size - window[0][0]
        for _, shorter in reversed(self.tiers[: level + 1]):
            while gap and (at := bisect_right(shorter, (gap + 1,))):
                window.append(shorter.pop(at - 1))
                gap -= window[-1][0]
        source = next((tier for _, tier in self.tiers[: level + 1] if tier), None)
        if gap and source:  # every piece left is longer than the gap
            length, document, start = source.pop()
            window.append((gap, document, start))
            self.put((length - gap, document, start + gap))
            gap = 0
        return window, gap


def _deal(sizes: list[int], step_tokens: int) -> list[int]:
    """A step for each window, longest first into the emptiest step, so that steps are nearly equal."""
    loads = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    steps = []
    for size in sizes:
        load, step = loads[0]
        heapq.heapreplace(loads, (load + size, step))
        steps.append(step)
    return steps


def pack(docs: DataFrame, tokenizer: str, end_id: int, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """The pieces of every document and their places in the windows.

    ``tokenizer`` is the path of a word-wise tokenizer file, read by the driver. A piece has
    ``ids`` (little-endian unsigned 32-bit) from token ``start`` of its document, which has
    ``doc_tokens`` in all; it stands at ``offset`` of window ``sequence_id``, whose context
    size is ``context``, in training step ``step_id``.
    """
    definition, contexts, end = Path(tokenizer).read_text(), tuple(sorted(contexts)), array("I", [end_id]).tobytes()
    longest = contexts[-1]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pool = WordEncoder.of(definition), _Pool(contexts)
        sequence = step = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[object, bytes]] = {}  # the documents that have pieces waiting
        ready: list[tuple[int, list[tuple]]] = []  # windows (context size, rows) without a step
        n_docs = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist()), strict=True):
                    held[n_docs] = doc_id, ids + end
                    length = len(ids) // ID_BYTES + 1
                    for start in range(0, length, longest):
                        pool.put((min(longest, length - start), n_docs, start))
                    n_docs += 1
            for size, pieces in pool.windows(last=batch is None):
                rows, offset = [], 0
                for length, document, start in pieces:
                    doc_id, ids = held[document]
                    rows.append((doc_id, start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES], len(ids) // ID_BYTES, sequence, offset, size))
                    offset += length
                ready.append((size, rows))
                sequence += 1
            waiting = pool.documents()
            held = {document: held[document] for document in waiting}
            if batch is None:
                dealt, ready = ready, []
            elif sum(size for size, _ in ready) >= 2 * STEPS_AT_ONCE * step_tokens:
                dealt, ready = ready[::2], ready[1::2]
            else:
                continue
            dealt.sort(key=lambda window: -window[0])
            steps = _deal([size for size, _ in dealt], step_tokens)
            yield pd.DataFrame([(*row, step + own) for (_, rows), own in zip(dealt, steps, strict=True) for row in rows], columns=COLUMNS)
            step += max(steps, default=-1) + 1

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(packed, f"doc_id {id_type}, {PIECE}")
