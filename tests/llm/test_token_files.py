"""Token files: exact round trips, reading single documents, damage and compatibility."""

from __future__ import annotations

import io
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerlens.llm import byte_ids, token_files
from ledgerlens.session import local_path, work_dir
from tests.llm.helpers import BYTE_TOKENIZER, odd_docs


class Kept(io.BytesIO):
    """A file whose bytes can be read after it is closed, and that notes what is read."""

    def close(self):
        self.data = self.getvalue()


def test_ids_equal_those_of_the_tokenizers_library():
    tokenizer, own = Tokenizer.from_file(BYTE_TOKENIZER), byte_ids.encoding(Path(BYTE_TOKENIZER).read_text())
    points = [chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000]  # no letters lie beyond
    for start in range(0, len(points), 1 << 16):
        text = "".join(f"a{c}1 {c}" for c in points[start : start + (1 << 16)]) + "<|endoftext|> x  <|endoftext|>"
        for special in (False, True):
            tokenizer.encode_special_tokens = not special
            ids = own.encode(text, allowed_special="all") if special else own.encode_ordinary(text)
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "RANGE_BYTES", 4_000)
    tokenizer, docs, path = Tokenizer.from_file(BYTE_TOKENIZER), odd_docs(spark), work_dir(spark, "test")
    token_files.write(docs, path, BYTE_TOKENIZER, 2)
    rows = token_files.read(spark, path).collect()
    found = sorted((row.start, row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows if row.doc_id is not None)
    expected = [(row.doc_id, tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]) for row in docs.collect()]
    assert [f[1] for f in found] == sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert sorted(map(str, ((f[1], f[2]) for f in found))) == sorted(str(e) for e in expected if e[0] is not None)
    starts = sorted((row.start, len(row.ids) // 4) for row in rows)
    assert [start for start, _ in starts] == np.cumsum([0, *(n for _, n in starts[:-1])]).tolist()
    assert len(list(Path(local_path(path), "data").iterdir())) > 3

    wanted = spark.createDataFrame([(11,), (11,), (7,), (10,), (-5,), (None,), (10**6,)], "doc_id long")
    some = token_files.read(spark, path, wanted).collect()
    assert sorted((r.start, r.doc_id, bytes(r.ids)) for r in some) == sorted((r.start, r.doc_id, bytes(r.ids)) for r in rows if r.doc_id in (7, 10, 11))


def test_empty_table(spark):
    path = work_dir(spark, "test")
    token_files.write(odd_docs(spark).limit(0), path, BYTE_TOKENIZER, 2)
    assert token_files.read(spark, path).isEmpty() and token_files.read(spark, path, odd_docs(spark)).isEmpty()


def test_only_wanted_frames_are_unpacked_and_damage_is_noticed():
    out, draw = Kept(), np.random.default_rng(1)
    writer = token_files.TokenWriter(out)
    texts = [draw.integers(0, 50_000, n).astype("<u4").tobytes() for n in (3, 300_000, 1, 65_000, 70_000, 2)]
    for i, ids in enumerate(texts):
        writer.add(i, ids)
    writer.close()
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.data), read_across_frames=True) as plain:
        assert plain.read() == b"".join(texts)  # as any zstandard tool would unpack it

    reader = token_files.TokenReader(io.BytesIO(out.data))
    assert [reader.ids(i) for i in (5, 0, 3, 1, 4, 2)] == [texts[i] for i in (5, 0, 3, 1, 4, 2)]
    damaged = bytearray(out.data)
    damaged[100] ^= 1
    reader = token_files.TokenReader(io.BytesIO(damaged))
    assert reader.ids(5) == texts[5]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.ids(0)
    with pytest.raises(ValueError):
        token_files.TokenReader(io.BytesIO(out.data[:-3]))
