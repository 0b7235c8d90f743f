"""Which tokens of two tokenizers stand for the same stretch of text.

A byte-level tokenizer (A) and a sentencepiece model (B) cut the same bytes at different
places. Each side's ends are kept in a dictionary from the byte offset to the token's number.
Offsets that both dictionaries hold cut the text into groups, the shortest stretches that
both sides cover with whole tokens. Every A token of a group is linked to every B token of it.

Counted over all documents, the links make a translation table between the vocabularies:
for each pair of ids, the number of documents that link it.

A starts texts with a space, as B does by itself. Null and empty texts have no tokens, nor
have texts that B changes, such as those with characters it normalises. Special tokens in a
text are text. Each repeated row counts as a document of its own. Very long texts are aligned
whole; where the two sides share no end over a long stretch, its links are multiplied out by
distinct ids rather than one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.byte_ids import encoding, token_bytes
from ledgerlens.llm.frames import blocks

#: Links of one group that are written out one by one; larger groups are multiplied out by distinct ids.
PLAIN_LINKS = 1 << 10
ALIGNMENT = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<pair: bigint, times: bigint>>"
#: About how many words' alignments a Python worker remembers, and the characters of the longest.
MEMORY = 600_000
LONGEST = 64
#: Words given to the tokenizers at once; few enough to stay in the processor's cache.
TOGETHER = 1000
#: White space of one byte, as a table over all bytes, and of several.
WHITE = np.array([byte < 0x80 and chr(byte).isspace() for byte in range(256)])
WIDE_WHITE = [chr(point).encode() for point in range(0x80, 0x3001) if chr(point).isspace()]
LINK = pa.struct([("pair", pa.int64()), ("times", pa.int64())])


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]


def slices(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before the end of each group."""
    at_a, at_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1), strict=True)) for ends in (ends_a, ends_b))
    common = list(filter(at_a.__contains__, at_b))
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


def sizes(stops_a: np.ndarray, stops_b: np.ndarray) -> np.ndarray:
    """The number of links of each group."""
    return np.diff(stops_a, prepend=0) * np.diff(stops_b, prepend=0)


def every_link(a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each linked pair as often as it is linked, group after group. ``counts`` has the links of each group, or 0 to leave it out."""
    width = np.diff(stops_b, prepend=0)
    group = np.repeat(np.arange(len(counts)), counts)
    row, column = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts), width[group])
    return a[np.r_[0, stops_a[:-1]][group] + row] << 32 | b[np.r_[0, stops_b[:-1]][group] + column]


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of all parts, with the sums of their times."""
    pairs, times = map(np.concatenate, zip(*parts, strict=True))
    distinct, place = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, times)
    return distinct, total


def links(a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked pairs (A id in the upper, B id in the lower half) and how often each is linked."""
    counts = sizes(stops_a, stops_b)
    is_large = counts > PLAIN_LINKS
    plain = every_link(a, b, stops_a, stops_b, np.where(is_large, 0, counts))
    parts = [(plain, np.ones(len(plain), np.int64))]
    for large in np.flatnonzero(is_large):
        start_a, start_b = (stops[large - 1] if large else 0 for stops in (stops_a, stops_b))
        ids_a, n_a = np.unique(a[start_a : stops_a[large]], return_counts=True)
        ids_b, n_b = np.unique(b[start_b : stops_b[large]], return_counts=True)
        parts.append(((ids_a[:, None] << 32 | ids_b).ravel(), (n_a[:, None] * n_b).ravel()))
    return summed(parts)


def strings(ends: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    """The strings that lie in ``data`` between each two ends."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def joined(found: pa.Array) -> bytes:
    """All strings of a new array as one."""
    return (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes()


def cut(texts: list[str], by_word: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, each with the space before it, and the number of words before each text and after the last.

    Texts are cut at spaces between two characters that aren't white space."""
    encoded = [text.encode() for text in texts]
    data = b" " + b" ".join(encoded)
    ends = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    starts = ends[:-1]
    if by_word:
        narrow = data
        for space in WIDE_WHITE:
            narrow = narrow.replace(space, b"\t" * len(space))
        letters = np.frombuffer(narrow, np.uint8)
        white = WHITE[letters]
        is_start = letters == ord(" ")
        is_start[1:] &= ~white[:-1]
        is_start[:-1] &= ~white[1:]
        is_start[-1] = False
        is_start[starts] = True
        starts = np.flatnonzero(is_start)
    return strings(np.r_[starts, len(data)], data).dictionary_encode(), np.searchsorted(starts, ends)


def sums(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the numbers between each two bounds."""
    return np.diff(np.r_[0, np.cumsum(numbers)][bounds])


class Aligner:
    """Aligns texts by two tokenizer definitions.

    Neither side has tokens that reach over a single space into the next word, so both end
    a token before it. Texts are cut there, and the alignment of each word is remembered: the
    tokens of its groups in order, each as a number that also says whether it ends its side of
    a group. Counts, text forms and links are made from these for each distinct word of many
    texts, and then put together for each text.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = encoding(byte_level), SentencePieceProcessor(model_proto=pieces)
        bytes_a = token_bytes(byte_level)
        self.bytes = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)], piece_bytes(self.b)
        self.lengths = [np.array([len(data) for data in side]) for side in self.bytes]
        self.data = [pa.array(side, pa.large_binary()) for side in self.bytes]
        # Each id with what may follow it in the text form of the groups: the next of its side, or the other side.
        words = [f"{i}{after}" for side, last in zip(self.bytes, "|;", strict=True) for after in ("," + last) for i in range(len(side))]
        self.words, self.word_lengths = pa.array(words, pa.large_binary()), np.array([len(word) for word in words])
        self.by_word = not any(b" " in piece.lstrip(b" ") for piece in self.bytes[1])
        self.known: dict[bytes, bytes] = {}

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text, the numbers of tokens, groups and links, the groups as text, and the links with their times."""
        for block in blocks(texts):
            words, bounds = cut(block, self.by_word)
            data, ends = joined(words.dictionary), np.cumsum([0, *pc.binary_length(words.dictionary).to_numpy()]).tolist()
            distinct = [data[start:end] for start, end in pairwise(ends)]
            found = list(map(self.known.get, distinct))
            learnt = self._learn([word for word, tokens in zip(distinct, found, strict=True) if tokens is None])
            tokens = [learnt[word] if tokens is None else tokens for word, tokens in zip(distinct, found, strict=True)]
            yield from self._joined(tokens, words.indices.to_numpy(), bounds)

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The tokens of new words, which are remembered unless they are unusual."""
        # White space at the edge of a text would join that of a neighbour.
        texts = [word[1:].decode() for word in words]
        alone = {word for word, text in zip(words, texts, strict=True) if not text or len(text) > LONGEST or text != text.strip()}
        together = [word for word in words if word not in alone]
        learnt = {}
        for start in range(0, len(together), TOGETHER):
            some = together[start : start + TOGETHER]
            learnt.update(zip(some, self._tokens(some), strict=True))
        # The usual words come early, so a full memory is kept as it is.
        if len(self.known) < MEMORY:
            self.known |= learnt
        return learnt | {word: self._tokens([word])[0] for word in alone}

    def _unchanged(self, side: int, ids: np.ndarray, data: bytes) -> bool:
        return joined(self.data[side].take(pa.array(ids))) == data

    def _tokens(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word's groups; none for an empty text and for words that B changes."""
        data = b"".join(words)
        text = data.decode()
        a, b = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64), np.array(self.b.encode(text[1:]), np.int64)
        if not (len(b) and self._unchanged(0, a, data) and self._unchanged(1, b, data)):
            if len(words) == 1:
                return [b""]
            alone = self.b.encode([word[1:].decode() for word in words], num_threads=1)
            kept = [word for word, ids in zip(words, alone, strict=True) if b"".join(map(self.bytes[1].__getitem__, ids)) == word]
            if len(kept) == len(words):
                return [self._tokens([word])[0] for word in words]
            found = dict(zip(kept, self._tokens(kept), strict=True)) if kept else {}
            return [found.get(word, b"") for word in words]
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b), strict=True))
        stops_a, stops_b = slices(ends_a, ends_b)
        n_a, n_b = map(len, self.bytes)
        b += 2 * n_a
        order = np.empty(len(a) + len(b), np.int32)
        at_a = np.arange(len(a)) + np.repeat(np.r_[0, stops_b[:-1]], np.diff(stops_a, prepend=0))
        at_b = np.arange(len(b)) + np.repeat(stops_a, np.diff(stops_b, prepend=0))
        a[stops_a - 1] += n_a
        b[stops_b - 1] += n_b
        order[at_a], order[at_b] = a, b
        # The group, and from it the tokens, at which each word ends.
        last = np.searchsorted(ends_a[stops_a - 1], np.cumsum(list(map(len, words))))
        stops = (order.itemsize * (stops_a + stops_b)[last]).tolist()
        tokens = order.tobytes()
        return [tokens[start:stop] for start, stop in zip([0, *stops], stops, strict=False)]

    def _joined(self, distinct: list[bytes], places: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """The alignments of texts from the tokens of distinct words, the places there of all words, and the number of words before each text."""
        tokens = np.frombuffer(b"".join(distinct), np.int32)
        ends = np.cumsum([0, *map(len, distinct)]) // tokens.itemsize
        n_a, n_b = map(len, self.bytes)
        is_b, is_last = tokens >= 2 * n_a, tokens >= 2 * n_a + n_b
        a, b = tokens[~is_b].astype(np.int64), tokens[is_b].astype(np.int64) - 2 * n_a
        stops_a, stops_b = np.flatnonzero(a >= n_a) + 1, np.flatnonzero(b >= n_b) + 1
        a, b = a % n_a, b % n_b
        each_b, each_group = sums(is_b, ends), sums(is_last, ends)
        numbers = [sums(each[places], bounds).tolist() for each in (np.diff(ends) - each_b, each_b, each_group)]
        changed = sums((ends[1:] == ends[:-1])[places], bounds).tolist()

        forms = joined(self.words.take(pa.array(tokens)))
        form_ends = np.r_[0, np.cumsum(self.word_lengths[tokens])][ends]
        forms = joined(strings(form_ends, forms).take(pa.array(places)))
        form_ends = np.r_[0, np.cumsum(np.diff(form_ends)[places])][bounds].tolist()

        # Words with many links keep them with their times, the others one by one.
        counts = sizes(stops_a, stops_b)
        groups = np.r_[0, np.cumsum(each_group)]
        is_large = sums(counts, groups) > PLAIN_LINKS
        large = {}
        for word in np.flatnonzero(is_large).tolist():
            first, last = groups[word : word + 2]
            start_a, start_b = (stops[first - 1] if first else 0 for stops in (stops_a, stops_b))
            large[word] = links(a[start_a:], b[start_b:], stops_a[first:last] - start_a, stops_b[first:last] - start_b)
        counts[np.repeat(is_large, each_group)] = 0
        n_links = np.r_[0, np.cumsum(counts)][groups]
        pairs = pa.LargeListArray.from_arrays(n_links, every_link(a, b, stops_a, stops_b, counts)).take(pa.array(places)).flatten().to_numpy().copy()
        pair_ends = np.r_[0, np.cumsum(np.diff(n_links)[places])][bounds]
        for start, end in pairwise(pair_ends.tolist()):
            pairs[start:end].sort()
        is_new = np.r_[pairs[:1] == pairs[:1], pairs[1:] != pairs[:-1], True]
        is_new[pair_ends] = True
        firsts = np.flatnonzero(is_new)
        distinct_ends = np.searchsorted(firsts, pair_ends).tolist()
        pairs, times = pairs[firsts[:-1]], np.diff(firsts)
        many = sums(is_large[places], bounds).tolist()

        for text, (start, end) in enumerate(pairwise(distinct_ends)):
            if changed[text]:
                yield 0, 0, 0, 0, "", pairs[:0], times[:0]
                continue
            own = pairs[start:end], times[start:end]
            if many[text]:
                own = summed([own, *(large[word] for word in places[bounds[text] : bounds[text + 1]].tolist() if word in large)])
            form = forms[form_ends[text] : form_ends[text + 1] - 1].decode()
            yield *(number[text] for number in numbers), int(own[1].sum()), form, *own


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def aligner(byte_level: str, pieces: str) -> Callable[[str], Column]:
    """A function from a text column to its alignment, by a byte-level tokenizer file and a sentencepiece model, read by the driver.

    The alignment has the numbers ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the
    ``groups`` as text (``a1,a2|b1;a3|b2``), and its distinct ``links`` with their ``times``.
    """
    definition, model = Path(byte_level).read_text(), Path(pieces).read_bytes()

    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        found = list(zip(*_aligner(definition, model).align(text.as_py() for text in texts), strict=True)) or [()] * 7
        *numbers, groups, pairs, times = found
        ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        nothing = np.zeros(0, np.int64)
        flat = pa.StructArray.from_arrays([np.concatenate([nothing, *pairs]), np.concatenate([nothing, *times])], fields=list(LINK))
        arrays = [*(pa.array(number, pa.int64()) for number in numbers), pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, flat)]
        return pa.StructArray.from_arrays(arrays, names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return align


def translations(aligned: DataFrame) -> DataFrame:
    """For each ``pair`` in the ``links`` of all rows: ``n_docs`` that hold it, and whether that is the ``best`` of its A id.

    The table has at most one row for each pair of the vocabularies, whatever the corpus.
    """
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    id_a = F.shiftright("pair", 32)
    highest = counts.groupBy(id_a.alias("a")).agg(F.max("n_docs").alias("most"))
    return counts.join(highest, id_a == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def rated(aligned: DataFrame, table: DataFrame) -> DataFrame:
    """For each ``row`` of ``aligned`` with links: ``n_best``, its links that are best translations, and ``count_sum`` over its links."""
    # The table is small beside the links, which needn't be sorted for a hash join.
    found = aligned.select("row", F.inline("links")).join(table.hint("shuffle_hash"), "pair")
    return found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
