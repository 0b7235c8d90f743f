"""Journal-ranking reconciliation jobs over the ``ranking_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import journals
from ledgerlens.operators.titles import similar_titles
from ledgerlens.session import work_dir
from ledgerlens.sinks.files import csv_single_file_sink, csv_sink
from ledgerlens.sources.rankings import JCS, RANKINGS, SCIMAGO, data_rows, header_fields, read_ranking
from ledgerlens.sources.tables import read_table

MATCHED_FILE_NAME = "journals_matched.csv"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking files' lines (``ranking_lines``)."""
    return read_table(spark, tables_dir, "ranking_lines")


def journals_matched(spark: SparkSession, tables_dir: str, export_file: str | None = None) -> DataFrame:
    """Titles present in both rankings (case-insensitive), with type, SJR and impact
    factor as decimals; also exported as one ';' CSV file with a header. Without an
    export path the file goes under the session's checkpoint folder."""
    return _export_matched(spark, lines(spark, tables_dir), export_file)


def match_ranking_files(spark: SparkSession, scimago_path: str, jcs_path: str, export_file: str | None = None) -> DataFrame:
    """The same from the two rankings' CSV files as downloaded."""
    both = read_ranking(spark, scimago_path, SCIMAGO).unionByName(read_ranking(spark, jcs_path, JCS))
    return _export_matched(spark, both, export_file)


def _export_matched(spark: SparkSession, ranking_lines: DataFrame, export_file: str | None) -> DataFrame:
    result = journals.matched(ranking_lines)
    target = export_file or f"{work_dir(spark, 'journals')}/{MATCHED_FILE_NAME}"
    staged = work_dir(spark, "journals-matched")
    result.write.parquet(staged)
    matched = spark.read.parquet(staged)
    csv_single_file_sink(matched, target)
    return matched


def count_matched_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of reconciled journal rows."""
    return journals.matched(lines(spark, tables_dir)).agg(F.count(F.lit(1)).alias("n"))


def journals_unmatched_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JCS titles with no SCImago title equal after lower-casing, with how many JCS rows carry each."""
    return journals.unmatched_titles(lines(spark, tables_dir))


def suggest_journal_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each JCS title without a SCImago title equal after lower-casing, all SCImago titles that share at least 80% of their words with it."""
    missing = journals.unmatched_titles(lines(spark, tables_dir)).select("full_journal_title")
    return similar_titles(missing, data_rows(lines(spark, tables_dir), SCIMAGO).select("title").distinct())


def distinct_scimago_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (title, type, SJR as a decimal) of SCImago rows with an SJR field."""
    return journals.scimago_values(lines(spark, tables_dir))


def distinct_jcs_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (title, impact factor as a decimal) of JCS rows."""
    return journals.jcs_values(lines(spark, tables_dir))


def normalize_ranking_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header fields with their normalised column names."""
    return header_fields(lines(spark, tables_dir))


def parse_jcs_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JCS data lines as text columns under normalised names, blank-named columns included."""
    rows = data_rows(lines(spark, tables_dir), JCS)
    return rows.select("line_id", *[F.col(f"`{c}`") for c in JCS.columns])


def parse_sjr_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SCImago line's SJR text and its two-place decimal (null when unreadable)."""
    return journals.sjr_decimals(lines(spark, tables_dir))


def parse_jcs_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JCS line's Total Cites (decimal comma fixed), impact factor and Eigenfactor as 32-bit floats."""
    return journals.jcs_floats(lines(spark, tables_dir))


def ranking_unparsable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ranking fields whose text is not a number after the decimal-comma fix, for correction."""
    return journals.unparsable_values(lines(spark, tables_dir))


def journals_wide(spark: SparkSession, tables_dir: str, export_folder: str | None = None) -> DataFrame:
    """Every JCS row, cleaned, left-joined to the SCImago rows of the same exact title;
    also exported as CSV part files, by default under the session's checkpoint folder."""
    staged = work_dir(spark, "journals-wide")
    journals.wide(lines(spark, tables_dir)).write.parquet(staged)
    joined = spark.read.parquet(staged)
    csv_sink(joined, export_folder or work_dir(spark, "journals-wide-csv"))
    return joined


def infer_ranking_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranking and column: the type its values would be read as (int, bigint,
    double or string), as a schema-inferring CSV read would choose."""
    parts = []
    for ranking in RANKINGS:
        rows = data_rows(lines(spark, tables_dir), ranking)
        types = journals.infer_types(rows, ranking.columns)
        parts.append(types.select(F.lit(ranking.name).alias("ranking"), "column", "inferred_type"))
    return parts[0].unionByName(parts[1])
