"""Fast encoding with a lower-casing tokenizer whose tokens never cross white space."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import Merges, byte_letters
from ledgerlens.llm.frames import blocks

WORD_END = "</w>"
#: What the tokenizer takes as one piece; a line feed separates the words looked at together.
PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Words whose ids a Python worker remembers; beyond it, the memory starts anew.
MEMORY = 1_000_000

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word, and each distinct word once.

    It follows the tokenizer's own steps: composed Unicode form, lower case, pieces of
    letters, single digits and symbols, then merges that know a piece's end. Words that may
    hold a special token go through the tokenizers library.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(definition)["model"]
        self.merges = Merges(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.inner, self.final = (np.array([model["vocab"][letter + end] for letter in byte_letters()], np.int32) for end in ("", WORD_END))
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The encoder of this definition that the Python worker already has, or a new one."""
        if definition not in _encoders:
            _encoders[definition] = cls(definition)
        return _encoders[definition]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        for block in blocks(texts):
            split = [text.encode().split() for text in block]
            if len(self.known) > MEMORY:
                self.known.clear()
            self._learn(list(set().union(*split).difference(self.known)))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        special = [word for word in words if b"<|" in word]
        for word in special:
            self.known[word] = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if special:
            words = [word for word in words if b"<|" not in word]
        # A capital sigma has one lower-case form here, wherever it stands.
        text = unicodedata.normalize("NFC", b"\n".join([*words, b""]).decode()).replace("Σ", "σ").lower()
        pieces = PIECES.findall(text)
        if not words:
            return
        raw = np.frombuffer("".join(pieces).encode(), np.uint8)
        letters = np.r_[np.flatnonzero(raw & 0xC0 != 0x80), len(raw)]
        ends = letters[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        symbols = self.inner[raw]
        symbols[ends - 1] = self.final[raw[ends - 1]]
        merged, _ = self.merges.apply(symbols, np.diff(ends, prepend=0))
        # Line feeds merge with nothing, so their ids still part the words.
        stops = np.flatnonzero(merged == self.final[ord("\n")])
        data, stops = merged.astype("<u4").tobytes(), (4 * stops).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *(stop + 4 for stop in stops)], stops, strict=False)), strict=True))
