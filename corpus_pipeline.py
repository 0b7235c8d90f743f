"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, tables_dir) and works on what the stage before it kept.
``run`` writes each stage's result to the session's shared work folder and reads it again,
so a lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import lines, packing, passages, quality, simhash
from ledgerlens.llm.frames import documents, written
from ledgerlens.llm.queries import PACKING_END, tokenizer_path
from ledgerlens.sources.tables import read_table


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` counted anew where there is one."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return quality.keep_good(documents(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves lines that many documents share in one of them."""
    return _measured(lines.clean(docs, lines.build(documents(docs))), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one(documents(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes passages of 35 words or more that occur more than once."""
    return _measured(passages.remove_repeats(documents(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the tokenised documents into training windows."""
    return packing.pack(documents(docs), tokenizer_path(None, "word_bpe_49k.json"), PACKING_END)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
