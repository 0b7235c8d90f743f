"""Title suggestions against a comparison of every pair."""

from __future__ import annotations

import re
import unicodedata
from itertools import combinations

import pytest

from ledgerlens.operators.titles import sets_to_compare, similar_titles
from ledgerlens.plans import journals as P
from ledgerlens.sources.rankings import SCIMAGO, data_rows
from tests.compare import plan_text


def words(title: str) -> set[str]:
    plain = "".join(c for c in unicodedata.normalize("NFD", title.lower()) if not unicodedata.combining(c))
    return set(re.findall(r"[^\W_]+", plain))


def every_pair(left, right):
    sets = {t: words(t) for t in {*left, *right} if t is not None}
    pairs = ((a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in left for b in right if a is not None and b is not None)
    return {(a, b): shared / either for a, b, shared, either in pairs if shared and 10 * shared >= 8 * either}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suggestions_match_every_pair(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = P.suggest_journal_matches(spark, folder).collect()
    left = [r[0] for r in P.journals_unmatched_titles(spark, folder).collect()]
    right = [r[0] for r in data_rows(P.lines(spark, folder), SCIMAGO).select("title").distinct().collect()]
    assert len(rows) == len({r[:2] for r in rows})
    assert {r[:2]: r[2] for r in rows} == every_pair(left, right)


def test_accents_order_and_odd_titles(spark):
    left = ["REDES E SOLOS ", "Anais de Física Social Urbana", "a b c d e f g h i j", "...", "", None, "de de de"]
    right = ["Solos e Redes", "Anais de Física Social", "Anais de Fisica", "j i h g f e d c b", "a b c d e f g h x y", "***", "De", None]
    frames = [spark.createDataFrame([(t,) for t in titles], f"{name} string") for titles, name in ((left, "l"), (right, "r"))]
    found = {r[:2]: r[2] for r in similar_titles(*frames).collect()}
    assert found == every_pair(left, right)
    assert found["REDES E SOLOS ", "Solos e Redes"] == 1 and found["Anais de Física Social Urbana", "Anais de Física Social"] == 0.8


def test_titles_of_common_words_are_compared_with_few_others(spark):
    """Each word is in over 100 of the 486 titles; by one shared word, 100,000 pairs would be compared."""
    titles = [" ".join(chosen) for chosen in combinations("abcdefghijklmnop", 5)][::9]
    frame = spark.createDataFrame([(t.split(),) for t in titles], "words array<string>")
    assert len(titles) <= sets_to_compare(frame, frame, 80).count() < 25 * len(titles)


def test_word_sets_are_prepared_once_for_both_sides(spark):
    """Each side's titles are split into words for the word sets and for the result, no more.

    The plan names each splitting twice, since titles without words are dropped first.
    """
    found = similar_titles(spark.range(50).selectExpr("concat('a b ', id) AS l"), spark.range(60).selectExpr("concat('B a ', id) AS r"))
    assert len(found.collect()) == 50
    assert plan_text(found, "simple").split("Initial Plan")[0].count("ArrowEvalPython") <= 8


@pytest.mark.parametrize("percent", [50, 67, 80, 100])
def test_common_and_rare_words_of_short_and_long_titles(spark, percent):
    common = [" ".join(chosen) for n in (1, 2, 3, 4, 6) for chosen in combinations("abcdefgh", n)]
    long = [" ".join(f"w{i}" for i in range(start, start + 40)) for start in (0, 3, 30)]
    left, right = [*common[::3], *long, "a b c d rare"], [*common, "a b c rare", f"{long[0]} a b c"]
    frames = [spark.createDataFrame([(t,) for t in titles], f"{name} string") for titles, name in ((left, "l"), (right, "r"))]
    rows = [tuple(r) for r in similar_titles(*frames, percent).collect()]
    sets = {t: words(t) for t in {*left, *right}}
    pairs = ((a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in left for b in right)
    assert sorted(rows) == sorted((a, b, shared / either) for a, b, shared, either in pairs if 100 * shared >= percent * either)
