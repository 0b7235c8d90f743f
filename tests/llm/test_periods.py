"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm import periods
from tests.llm.helpers import odd_docs


def runs_by_trial(words):
    found, n = {}, len(words)
    for period in range(1, n // periods.REPEATS + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(periods.LEAST, periods.REPEATS * period):
                found.setdefault((start, length), period)  # the smallest period of a stretch comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_found_by_trial():
    draw = random.Random(3)
    for trial in range(1500):
        letters = draw.randrange(1, 4)
        words = [draw.randrange(letters) for _ in range(draw.randrange(30))]
        for _ in range(draw.randrange(3)):
            words += [draw.randrange(letters) for _ in range(draw.randrange(1, 12))] * draw.randrange(1, 9)
            words += words[-draw.randrange(1, 20) :]
        assert periods.runs(np.array(words, np.int64)) == runs_by_trial(words), words


def test_very_long_periodic_texts():
    for period in (1, 7, 1000):
        words = np.r_[-1 - np.arange(3), np.tile(np.arange(period), 400_000 // period), -9] + 9
        assert (3, 400_000 // period * period, period) in periods.runs(words)


def test_collapse_keeps_the_first_period(spark):
    docs = odd_docs(spark)
    rows = docs.select("text", periods.collapse("text").alias("found")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = [word.decode() for word in (row.text or "").encode().split()]
        found = runs_by_trial(words) if len(words) < 1000 else periods.runs(np.unique(words, return_inverse=True)[1])
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.found.runs] == found
        assert row.found.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    by_text = {row.text: row.found.collapsed for row in rows}
    assert by_text["same " * 90] == "same" and by_text["p q r " * 40] == "p q r"
    assert docs.limit(0).select(periods.collapse("text")).isEmpty()
