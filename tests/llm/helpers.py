"""Rows that the document tests share. All texts are made up."""

from __future__ import annotations

import os
import random

from tests.compare import data_dir

SCHEMA = "doc_id long, text string, n_words string, ROW string"
WORD_TOKENIZER, BYTE_TOKENIZER = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows and ids, one word many times, and overlapping passages."""
    draw = random.Random(5)
    words = [f"w{draw.randrange(400)}" for _ in range(900)]
    line = "  This Line stands in many documents, word for word.\t"
    texts = [None, "", " \n\t ", "x", "same " * 90, "p q r " * 40, "Σας 'S it's 12a3\x1c \u0085 é ́ <|endoftext|>  x\n\n y \U0001f600", "long " + " ".join(words * 6)]
    for i in range(60):
        start = draw.randrange(800)
        part = words[start : start + draw.randrange(10, 90)]
        if i % 3 == 0:
            part[draw.randrange(len(part))] = "edited"
        texts.append(" ".join(part) + ("\n" + line if i % 4 == 0 else ""))
    rows = [(i, text, None, "kept") for i, text in enumerate(texts)]
    return [*rows, rows[10], rows[10], (11, "another text under a used id", "1", None), (None, texts[12], None, None)]


def odd_docs(spark):
    """The odd rows, with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame(odd_rows(), SCHEMA)


def plain_docs(spark):
    """The odd rows whose ids are unique."""
    return spark.createDataFrame([row for row in odd_rows()[: -4]], SCHEMA).select("doc_id", "text")


def small_tables() -> str:
    return data_dir("sf0.001")
