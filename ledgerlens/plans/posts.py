"""Customer post jobs over the ``posts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import serial_date
from ledgerlens.operators import quality
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table

POST_COLUMNS = ["nome", "postagem", "data"]


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer posts table."""
    return read_table(spark, tables_dir, "posts")


def count_per_author(df: DataFrame) -> DataFrame:
    """Posts per exact author name; null names form one group. Partial aggregation
    absorbs a prolific author inside each task before the shuffle."""
    return df.groupBy("nome").agg(F.count(F.lit(1)).alias("n"))


def posts_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per exact author name (null names form one group)."""
    return count_per_author(posts(spark, tables_dir))


def posts_serial_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post with its spreadsheet day number turned into a calendar date."""
    return posts(spark, tables_dir).select(*POST_COLUMNS, serial_date(F.col("data")).alias("post_date"))


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with missing or unusable fields, with every problem found."""
    return quality.flag_problems(posts(spark, tables_dir), quality.post_checks(), [*POST_COLUMNS, "src_file"])


def drop_repeated_post_files(spark: SparkSession, tables_dir: str, dropped: str | None = None) -> DataFrame:
    """The posts without files that repeat another file's rows under a new name.

    Files are compared by order-free sums of two hashes of their rows, so none is gathered
    whole. Each dropped file is listed with the first file it repeats in ``dropped``, by
    default under the session's checkpoint folder."""
    rows = posts(spark, tables_dir)
    fields = [part for name in ("nome", "postagem", "data") for part in (F.col(name), F.col(name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *fields).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    files = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("n"), *sums)
    same = ["n", "sum_1", "sum_2"]
    firsts = files.groupBy(*same).agg(F.min("src_file").alias("repeats"))
    listed = dropped or work_dir(spark, "repeated-post-files")
    files.join(firsts, same).where("src_file <> repeats").select("src_file", "repeats").write.parquet(listed)
    return rows.join(spark.read.parquet(listed), "src_file", "left_anti").select("nome", "postagem", "data", "src_file")


# ------------------------------------------------------------------ reference SQL

POSTS_PER_AUTHOR_SQL = "SELECT nome, COUNT(*) AS n FROM posts GROUP BY nome"

POSTS_SERIAL_DATES_SQL = "SELECT nome, postagem, data, DATE '1899-12-30' + data AS post_date FROM posts"

DISTINCT_POST_FILES_SQL = """
WITH files AS (SELECT src_file, list(r ORDER BY r) AS held
               FROM (SELECT src_file, {'a': nome, 'b': postagem, 'c': data} AS r FROM posts) GROUP BY src_file),
     firsts AS (SELECT MIN(src_file) AS src_file FROM files GROUP BY held)
SELECT nome, postagem, data, src_file FROM posts JOIN firsts USING (src_file)
"""
