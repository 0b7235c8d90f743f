"""Pairs of titles made of nearly the same words."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word that brings so few pairs of word sets together is enough by itself to have them compared.
FEW_PAIRS = 1000
# Which side has a word set, as bits.
LEFT, RIGHT = 1, 2


def title_words(title: Column) -> Column:
    """The distinct runs of letters and digits of a title in lower case without accents, sorted."""

    @F.pandas_udf("string")
    def decomposed(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    plain = F.regexp_replace(decomposed(F.lower(title)), r"\p{M}+", "")
    return F.sort_array(F.array_distinct(F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{Nd}]+)"))))


def _on(side: int) -> Column:
    """Whether a word set is on this side."""
    return F.col("sides").bitwiseAND(side) == side


def _with_rare_words(word_sets: DataFrame, percent: int) -> DataFrame:
    """Each word set with its ``sides`` and its ``rare`` words, first those that bring the fewest pairs together.

    A set of n words that shares at least ``percent`` of them with another can miss only
    ``missed`` = n - ceil(n * percent / 100), so its ``missed`` + k rarest words include
    the k rarest shared ones. Here k is 3. The first ``telling`` words bring few pairs together.
    """
    words = word_sets.select("*", F.explode("words").alias("word"))
    pairs = F.count_if(_on(LEFT)) * F.count_if(_on(RIGHT))
    ranked = words.join(words.groupBy("word").agg(pairs.alias("n")), "word")
    # Up to two thirds, similar sets that differ may share fewer than three words, so any one has to do.
    telling = F.count_if((F.col("n") <= FEW_PAIRS) | F.lit(3 * percent <= 200))
    by_number = F.sort_array(F.collect_list(F.struct("n", "word")))
    by_rank = ranked.groupBy("words").agg(by_number.alias("ranked"), telling.alias("telling"), F.max("sides").alias("sides"))
    missed = F.size("words") - F.ceil(F.size("words") * percent / 100).cast("int")
    return by_rank.select("words", "sides", F.slice(F.col("ranked.word"), F.lit(1), missed + 3).alias("rare"), missed.alias("missed"), "telling")


def _by_shared_words(word_sets: DataFrame) -> DataFrame:
    """Each word set once for every ``word`` and ``others`` that may be the rarest it shares with a similar set.

    A telling word needs no others. A common one takes the next two along (or one, or none,
    if the set has no more), since the pairs of sets that have it grow with the square of the titles.
    """
    first = F.posexplode(F.slice("rare", F.lit(1), F.col("missed") + 1)).alias("at", "word")
    rest = F.slice("rare", F.col("at") + 2, F.size("rare")).alias("rest")
    pairs = F.flatten(F.transform("rest", lambda a, i: F.transform(F.slice("rest", i + 2, F.size("rest")), lambda b: F.array(a, b))))
    others = F.when(F.col("at") < F.col("telling"), F.array(F.slice("rest", 1, 0))).when(F.size("rest") < 2, F.array("rest")).otherwise(pairs)
    return word_sets.select("*", first).select("*", rest).select("words", "rare", "word", F.explode(others).alias("others"))


def sets_to_compare(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of (left_words, right_words), each once, with all that share at least ``percent`` of their words and few others.

    ``left`` and ``right`` have one column of sorted word sets each, which may repeat.
    """
    both = left.toDF("words").withColumn("sides", F.lit(LEFT)).union(right.toDF("words").withColumn("sides", F.lit(RIGHT)))
    # Each word set is prepared once, whichever sides have it.
    rare = _with_rare_words(both.groupBy("words").agg(F.bit_or("sides").alias("sides")), percent)

    def of(side: int, name: str) -> DataFrame:
        return _by_shared_words(rare.where(_on(side))).withColumnsRenamed({"words": f"{name}_words", "rare": f"{name}_rare"})

    pairs = of(LEFT, "left").join(of(RIGHT, "right"), ["word", "others"])
    rarest_shared = F.slice(F.array_intersect("left_rare", "right_rare"), F.lit(1), F.size("others") + 1)
    return pairs.where(rarest_shared == F.concat(F.array("word"), "others")).select("left_words", "right_words")


def similar_titles(left: DataFrame, right: DataFrame, percent: int = 80) -> DataFrame:
    """(left title, right title, similarity) of all pairs that share at least ``percent`` of their words.

    ``left`` and ``right`` have one column of distinct titles each. Titles of the same words
    are compared once. Similarity is the number of shared words over that of all words in
    either title; a title without words has no pair.
    """
    (a,), (b,) = left.columns, right.columns
    left = left.where(F.col(a).isNotNull()).select(a, title_words(F.col(a)).alias("left_words"))
    right = right.where(F.col(b).isNotNull()).select(b, title_words(F.col(b)).alias("right_words"))
    pairs = sets_to_compare(left.select("left_words"), right.select("right_words"), percent)
    shared, either = F.size(F.array_intersect("left_words", "right_words")), F.size(F.array_union("left_words", "right_words"))
    pairs = pairs.where(shared * 100 >= either * percent).select("left_words", "right_words", (shared / either).alias("similarity"))
    return left.join(pairs, "left_words").join(right, "right_words").select(a, b, "similarity")
