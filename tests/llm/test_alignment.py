"""Links between the tokens of two tokenizers, against a plain version that compares every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import alignment, bpe
from tests.llm.helpers import BYTE_TOKENIZER, odd_docs

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_groups(text, tokenizer, model, pieces):
    """The groups of a text, by walking along both sides."""
    letters = {letter: bytes([byte]) for byte, letter in enumerate(bpe.byte_letters())}
    found = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, b"".join(letters[c] for c in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
    b = [(i, pieces[i]) for i in model.encode(text)]
    if not text or any(b"".join(data for _, data in side) != (" " + text).encode() for side in (a, b)):
        return []
    groups, own, other, lengths = [], [], [], [0, 0]
    while a or b:
        side = int(lengths[0] > lengths[1] or not a)
        i, data = (a, b)[side].pop(0)
        (own, other)[side].append(i)
        lengths[side] += len(data)
        if lengths[0] == lengths[1]:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_alignment_and_counts(spark):
    extra = [("naïve café 中文字符 🙂🙂 end",), ("=" * 700,), ("x" * 300 + " <|endoftext|> <s> </s>",), ("two  spaces\tand ▁ mark",), ("ﬁ ligature",), ("a\x00b",), ("<0x41>",)]
    texts = odd_docs(spark).where("coalesce(length(text), 0) < 3000").select("text").union(spark.createDataFrame(extra, "text string"))
    docs = texts.coalesce(1).select("text", F.monotonically_increasing_id().alias("row"))
    found = docs.select("text", "row", alignment.aligner(BYTE_TOKENIZER, PIECES)("text").alias("found")).select("text", "row", "found.*")
    rows, groups = found.collect(), {}
    tokenizer, model = Tokenizer.from_file(BYTE_TOKENIZER), SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    pieces = alignment.piece_bytes(model)
    for row in rows:
        groups[row.row] = plain_groups(row.text or "", tokenizer, model, pieces)
        own = Counter((a, b) for group in groups[row.row] for a in group[0] for b in group[1])
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[row.row])
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups[row.row]), sum(len(b) for _, b in groups[row.row]), len(groups[row.row]))
        assert row.n_links == own.total() and {(k.pair >> 32, k.pair & 0xFFFFFFFF): k.times for k in row.links} == dict(own)
    assert sum(not g for g in groups.values()) >= 3

    linked = {row: Counter((a, b) for own, other in found for a in own for b in other) for row, found in groups.items()}
    count = Counter(pair for own in linked.values() for pair in own)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    for row in alignment.rated(found, alignment.translations(found)).collect():
        own = linked.pop(row.row)
        assert row.count_sum == sum(count[pair] * n for pair, n in own.items())
        assert row.n_best == sum(n for pair, n in own.items() if count[pair] == most[pair[0]])
    assert not any(linked.values())
    assert found.limit(0).isEmpty()


def test_texts_are_aligned_word_by_word_as_whole(monkeypatch):
    # Made-up texts with white space, changed characters and long words at the places where texts are cut.
    texts = ["one two  three", " two\tone ", "  ", "a \n b c ", "x\x1c y \x1c z", "▁ a ▁b c▁", "a ﬁ b", "ﬁ", "é ̈b c", "中文 字符 　c", "=" * 700 + " b one", "x" * 3000 + " y " + "=-" * 900, "one", None, ""]
    by_word, whole = (alignment.Aligner(Path(BYTE_TOKENIZER).read_text(), Path(PIECES).read_bytes()) for _ in range(2))
    assert by_word.by_word
    whole.by_word = False
    for memory in (0, 1000):
        monkeypatch.setattr(alignment, "MEMORY", memory)
        for found, expected in zip(by_word.align(texts), whole.align(texts), strict=True):
            assert found[:5] == expected[:5] and all(np.array_equal(x, y) for x, y in zip(found[5:], expected[5:], strict=True))
    # Known words are not given to the tokenizers again.
    monkeypatch.setattr(by_word, "a", None)
    assert next(by_word.align(["one b one"]))[0] > 2


def test_new_words_are_given_to_the_tokenizers_in_small_lots(monkeypatch):
    # Merging takes longer for each word the more words lie in one text.
    found = alignment.Aligner(Path(BYTE_TOKENIZER).read_text(), Path(PIECES).read_bytes())
    encode, lots = found.a.encode_to_numpy, []

    class Counting:
        def encode_to_numpy(self, text, **options):
            lots.append(text.count(" "))
            return encode(text, **options)

    monkeypatch.setattr(found, "a", Counting())
    assert [n_a > 5000 for n_a, *_ in found.align([" ".join(f"w{i}x" for i in range(5000))] * 2)] == [True, True]
    assert sum(lots) == 5000 and max(lots) <= 1000


def test_large_groups_are_multiplied_out(monkeypatch):
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, 5, 60), draw.integers(0, 5, 50)
    stops = np.array([1, 30, 60]), np.array([20, 21, 50])
    plain = alignment.links(a, b, *stops)
    monkeypatch.setattr(alignment, "PLAIN_LINKS", 0)
    assert all((x == y).all() for x, y in zip(plain, alignment.links(a, b, *stops), strict=True))
