"""Jobs over a tables folder's ``documents`` and ``pages``, each with a digest of its operator's results.

Digests (hashes, counts and ids) make two runs comparable without moving texts. Tokenizer
files are looked for in ``tokenizers``, by default the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import alignment, bpe, languages, lines, packing, pages, passages, quality, sharding, simhash, token_files
from ledgerlens.llm.frames import documents, written
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table

SHARDS = 24
#: One fifth of the documents is held out of training, by a checksum of the id.
FOLDS = 5
PACKING_END = 1
STORED_END = 2


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(read_table(spark, tables_dir, "documents"))


def tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, by a model of the labelled documents that aren't held out."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    detect = languages.detector(languages.train(docs.filter(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), detect("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that also occur elsewhere, and a hash of the rest."""
    docs = passages.remove_repeats(_documents(spark, tables_dir).select("doc_id", "text"))
    kept = F.array_join(F.array_remove(F.split("text", quality.BREAK), ""), " ")
    return docs.select("doc_id", "n_words", "n_removed", _sha256(kept).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document stands in training windows of up to 2,048 tokens."""
    pieces = packing.pack(_documents(spark, tables_dir), tokenizer_path(tokenizers, "word_bpe_49k.json"), PACKING_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of nearly equal bytes, and a place in it, for every document."""
    placed = sharding.assign(_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others that hold them too, and a hash of the rest."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    cleaned = lines.clean(docs, lines.build(docs))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def render_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return documents(read_table(spark, tables_dir, "pages")).select("page_id", "url", pages.visible_text("html").alias("text"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The number and a hash of every document's byte-level token ids, and a hash of the text they decode to."""
    path = tokenizer_path(tokenizers, "byte_bpe_50k.json")
    ids = _documents(spark, tables_dir).select("doc_id", bpe.encoder(path)("text").alias("ids"))
    decoded = ids.withColumn("decoded", bpe.decoder(path)("ids"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group."""
    found = simhash.groups(_documents(spark, tables_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and failed rules, and whether it passes the prose policy."""
    docs, ledger = quality.add_ledger(_documents(spark, tables_dir).select("doc_id", "text"))
    measures = [F.col(f"{ledger}.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failed = F.col(f"{ledger}.failed")
    kept = quality.passes(failed, quality.BASE) & quality.passes(failed, quality.PROSE)
    return docs.select("doc_id", *measures, (~quality.passes(failed, quality.BASE)).alias("base_failed"), kept.alias("kept"), failed.alias("failed_rules"))


def store_token_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None, path: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the files they were written to, with a checksum of the ids read back.

    The files go to ``path``, by default a new folder under the session's shared work folder.
    """
    path = path or work_dir(spark, "token-files")
    token_files.write(_documents(spark, tables_dir), path, tokenizer_path(tokenizers, "byte_bpe_50k.json"), STORED_END)
    found = token_files.read(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / token_files.ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its links are among all documents."""
    align = alignment.aligner(*(tokenizer_path(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    found = _documents(spark, tables_dir).select("doc_id", F.monotonically_increasing_id().alias("row"), align("text").alias("found"))
    groups = F.when(F.col("found.n_groups") > 0, F.sha2("found.groups", 256)).otherwise("")
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    found = written(found.select("doc_id", "row", *(f"found.{n}" for n in numbers), groups.alias("groups_sha256"), "found.links"), "aligned-documents")
    rated = alignment.rated(found, written(alignment.translations(found), "token-translations"))
    sums = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return found.join(rated, "row", "left").select("doc_id", *numbers, *sums, "groups_sha256")
