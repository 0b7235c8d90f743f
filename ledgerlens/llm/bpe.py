"""Byte-pair encoding and decoding in batches, with numpy.

The symbols of many words lie in one flat array. In each round, every word merges its pair
of lowest rank wherever it occurs; ranks are found by binary search over the sorted pair
keys, and only pairs beside a merge are looked up again. Words that can merge no more leave
the array. Each distinct word is encoded once, and its ids are remembered.

Special tokens of the tokenizer file are found in the text and become their own ids. A null
text is an empty one, which has no ids. Any text decodes to itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.frames import blocks

NO_RANK = np.iinfo(np.int32).max
#: Words merged together; few enough to stay in the processor's cache.
BLOCK = 1 << 14
#: Words whose ids a Python worker remembers; beyond it, the memory starts anew.
MEMORY = 900_000
#: Splits a text into words for a byte-level vocabulary. White space is Unicode's, without the ASCII separators.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


#: A space between two characters that aren't white space.
SINGLE_SPACE = re.compile(r" (?=\S)(?<=\S )")


class Merges:
    """The merge rules of a vocabulary, searchable by pairs of ids."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]) -> None:
        pairs = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.ranks, self.results = keys[order], order.astype(np.int32), pairs[:, 2].astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of words, which lie one after another; none is empty. Returns the same form."""
        ends = np.cumsum(lengths)[BLOCK - 1 :: BLOCK]
        blocks = zip(np.split(symbols, ends), np.split(lengths, range(BLOCK, len(lengths), BLOCK)), strict=False)
        merged = [self._apply(*block) for block in blocks if len(block[1])]
        return np.concatenate([s for s, _ in merged]), np.concatenate([n for _, n in merged])

    def _apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(ranks, starts)
            lowest = np.repeat(lowest, np.diff(np.r_[starts, len(word)]))
            active = lowest != NO_RANK
            if not active.all():
                done.append((word[~active], symbols[~active]))
                word, symbols, ranks, lowest = word[active], symbols[active], ranks[active], lowest[active]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == lowest)
            if len(hits) > 1 and (np.diff(hits) == 1).any():  # of a run like "aaa", every other pair merges
                new_run = np.r_[True, np.diff(hits) != 1]
                first = np.maximum.accumulate(np.where(new_run, hits, 0))
                hits = hits[(hits - first) % 2 == 0]
            symbols[hits] = self.results[ranks[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            word, symbols, ranks = word[keep], symbols[keep], ranks[keep]
            hits -= np.arange(len(hits))
            for at in (hits, hits[hits > 0] - 1):  # the pairs that begin and end with a new symbol
                after = np.minimum(at + 1, len(word) - 1)
                same = (word[at] == word[after]) & (after > at)
                ranks[at] = np.where(same, self.rank(symbols[at], symbols[after]), NO_RANK)
        word = np.concatenate([w for w, _ in done]) if done else word
        symbols = np.concatenate([s for _, s in done]) if done else symbols
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


class ByteLevelBpe:
    """Encoder and decoder of a byte-level tokenizer file."""

    def __init__(self, definition: str) -> None:
        read = json.loads(definition)
        vocabulary = read["model"]["vocab"]
        letters = byte_letters()
        self.merges = Merges(vocabulary, [tuple(m.split(" ")) if isinstance(m, str) else m for m in read["model"]["merges"]])
        self.first = np.array([vocabulary[letter] for letter in letters], np.int32)
        self.special = {token["content"]: np.array([token["id"]], "<i4").tobytes() for token in read["added_tokens"]}
        self.specials = regex.compile("|".join(sorted(map(regex.escape, self.special), key=len, reverse=True)) or r"(?!)")
        value = {letter: byte for byte, letter in enumerate(letters)}
        self.data = {i: bytes(value[letter] for letter in token) for token, i in vocabulary.items() if token not in self.special}
        self.data |= {token["id"]: token["content"].encode() for token in read["added_tokens"]}
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> ByteLevelBpe:
        """The coder of this definition that the Python worker already has, or a new one."""
        if definition not in _coders:
            _coders[definition] = cls(definition)
        return _coders[definition]

    def _parts(self, text: str) -> list[str]:
        """The text cut at single spaces, where words never join, and around special tokens.

        A part stands for itself after a space. What no space precedes is marked by a line
        feed, with which no other part begins.
        """
        parts, start = [], 0
        for found in chain(self.specials.finditer(text), [None]):
            if plain := text[start : found.start() if found else None]:
                first, *others = SINGLE_SPACE.split(plain)
                parts += ["\n" + first, *others]
            if found:
                parts.append("\n" + found.group())
                start = found.end()
        return parts

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for block in blocks(texts):
            split = [self._parts(text) for text in block]
            if len(self.known) > MEMORY:
                self.known.clear()
            if not self.known:
                self.known |= {"\n" + token: ids for token, ids in self.special.items()}
            self._learn(list(set().union(*split).difference(self.known)))
            for parts in split:
                yield b"".join(map(self.known.__getitem__, parts))

    def _learn(self, parts: list[str]) -> None:
        if not parts:
            return
        # Parts that begin a text or end in white space are read alone, the others together.
        alone = [part for part in parts if part[0] == "\n" or part[-1].isspace()]
        others = list(set(parts).difference(alone))
        words = [WORDS.findall(part[1:] if part[0] == "\n" else " " + part) for part in alone]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        together = WORDS.findall(" " + " ".join(others)) if others else []
        ends = np.cumsum(np.fromiter(map(len, others), np.int64, len(others)) + 1)
        places = np.searchsorted(np.cumsum(np.fromiter(map(len, together), np.int64, len(together))), ends) + 1
        last = np.r_[0, np.cumsum(counts), counts.sum() + places]

        raw = [word.encode() for word in (*(word for found in words for word in found), *together)]
        merged, lengths = self.merges.apply(self.first[np.frombuffer(b"".join(raw), np.uint8)], np.fromiter(map(len, raw), np.int64, len(raw)))
        data, ends = merged.astype("<i4").tobytes(), (4 * np.r_[0, np.cumsum(lengths)][last]).tolist()
        self.known.update(zip((*alone, *others), (data[a:b] for a, b in zip(ends, ends[1:], strict=False)), strict=True))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode(errors="replace")


_coders: dict[str, ByteLevelBpe] = {}


def encoder(tokenizer: str) -> Callable[[str], Column]:
    """A function from a text column to its ids, by the byte-level tokenizer file at this path, read by the driver."""
    definition = Path(tokenizer).read_text()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(ByteLevelBpe.of(definition).encode(text.as_py() for text in texts))
        ends = np.cumsum([0, *(len(one) // 4 for one in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))

    return encode


def decoder(tokenizer: str) -> Callable[[str], Column]:
    """A function from a column of ids to their text, by the same file."""
    definition = Path(tokenizer).read_text()

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = ByteLevelBpe.of(definition)
        return pa.array((coder.decode(one.values.to_numpy()) if one.is_valid else None for one in ids), pa.string())

    return decode
