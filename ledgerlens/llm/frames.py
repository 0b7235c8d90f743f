"""Small DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from ledgerlens.session import work_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Bytes of documents that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def documents(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to hand texts to Python workers in small batches.

    Batches are otherwise cut by rows alone, and thousands of long texts fill a worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the session's shared work folder and read back.

    This cuts the lineage: lost executors reread the table instead of repeating the work.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def blocks(texts: Iterable[str | None], chars: int = 1 << 21) -> Iterator[list[str]]:
    """Texts in order, in lists of about ``chars`` characters, so that taking them apart needs little memory. Null is empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
