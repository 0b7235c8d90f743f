"""Language identification of documents that may mix languages.

A model holds, for each language, how likely each byte trigram is; trigrams share a fixed
number of hashed places, so a language takes ``4 * PLACES`` bytes however much text it
was learned from. A document is seen as trigrams drawn from several languages at unknown
proportions, which expectation-maximisation estimates. Languages leave the set, the rarest
first, while that raises the penalised likelihood: each must earn ``PENALTY`` times the
logarithm of the number of trigrams. All with next to no share leave together, so that a model
of many languages takes few estimates. Texts of any length are read whole, and repeated rows
get equal answers.

Null texts and texts without a letter are ``und`` with score 0, and so is everything when
no labelled text was learned from. Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import blocks

UNKNOWN = "und"
PLACES = 1 << 15
PENALTY = 5.0
ROUNDS = 12
#: Languages counted at once in a task before their counts are passed on.
HELD = 64
#: Languages below this part of an equal share have next to no share.
NEXT_TO_NONE = 0.2


def trigrams(text: str) -> np.ndarray:
    """The hashed place of each byte trigram of the text between two spaces, A-Z lower-cased."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    return grams >> np.uint32(17)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    likely: np.ndarray  # language, place

    def mixture(self, text: str) -> dict[str, float]:
        """The languages of a text that has letters, and their proportions, the largest first."""
        counts = np.bincount(trigrams(text), minlength=PLACES)
        places = np.flatnonzero(counts)
        counts, likely = counts[places].astype(float), self.likely[:, places].astype(float)
        price = PENALTY * np.log(counts.sum() + 1)
        alone = np.log(likely) @ counts
        best = np.array([alone.argmax()]), np.ones(1), alone.max()
        chosen = np.arange(len(likely))
        while len(chosen) > 1:
            shares, fit = _estimate(likely[chosen], counts)
            if fit - price * (len(chosen) - 1) > best[2]:
                best = chosen, shares, fit - price * (len(chosen) - 1)
            elif fit - price <= best[2]:
                break  # fewer languages fit no better than these, and two cost at least this much
            leaving = shares < NEXT_TO_NONE / len(chosen)
            leaving[shares.argmin()] = True
            chosen = chosen[~leaving]
        order = np.argsort(-best[1], kind="stable")
        return {self.languages[best[0][i]]: float(best[1][i]) for i in order}


def _estimate(likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages by expectation-maximisation, and the log-likelihood they reach."""
    shares = np.full(len(likely), 1 / len(likely))
    for _ in range(ROUNDS):
        mixed = shares @ likely
        shares = shares * (likely @ (counts / mixed)) / counts.sum()
    return shares, float(np.log(shares @ likely) @ counts)


def train(docs: DataFrame, language: str = "lang") -> LanguageModel:
    """A model of all texts whose ``language`` is known."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                if name not in held and len(held) == HELD:
                    yield rows(held)
                    held = {}
                sums = held.setdefault(name, np.zeros(PLACES, np.int64))
                for block in blocks(texts):
                    sums += np.bincount(trigrams("  ".join(block)), minlength=PLACES)
        yield rows(held)

    def rows(held: dict[str, np.ndarray]) -> pd.DataFrame:
        found = [pd.DataFrame({"language": name, "place": np.flatnonzero(sums), "n": sums[sums > 0]}) for name, sums in held.items()]
        return pd.concat([pd.DataFrame({"language": pd.Series(dtype=object), "place": [], "n": []}), *found])

    labelled = docs.select("text", F.col(language).cast("string").alias("language")).dropna()
    counts = labelled.mapInPandas(count, "language string, place int, n long").groupBy("language", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((len(languages), PLACES), 0.5)
    table[np.searchsorted(languages, counts["language"].to_numpy(str)) if languages else [], counts["place"].to_numpy(int)] += counts["n"].to_numpy(float)
    return LanguageModel(languages, (table / table.sum(1, keepdims=True)).astype(np.float32))


def detector(model: LanguageModel) -> Callable[[str], Column]:
    """A function from a text column to a struct: ``lang``, the main language; ``score``, its proportion; ``mixture``, all of them."""

    @F.pandas_udf("lang string, score double, mixture map<string, double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            mixture = model.mixture(text) if text and model.languages and any(map(str.isalpha, text)) else {UNKNOWN: 0.0}
            main = next(iter(mixture))
            found.append((main, mixture[main], mixture if main != UNKNOWN else {}))
        return pd.DataFrame(found, columns=["lang", "score", "mixture"])

    return detect
