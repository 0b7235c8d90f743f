"""Journal-ranking files held as lines (file_name, line_no, line).

Two rankings exist: SCImago (``scimago_*`` files) and JCS (``jcs_*`` files). Line 1 of
each file is its header; fields are ';'-separated and '"'-quoted with doubled quotes
inside; an empty field is null; nothing is trimmed. Data lines are parsed with Spark's
CSV parser (``from_csv``), one line per row, so a file's lines may sit in any partition.

Which field holds which column is looked up in each file's own header.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_header, normalize_header_text, split_fields, split_quoted, unique_names

# Header lines of the two rankings, as the ranking publishers export them. Files may order their columns otherwise.
SCIMAGO_HEADER = (
    "Rank;Sourceid;Title;Type;Issn;SJR;SJR Best Quartile;H index;Total Docs. (2020);"
    "Total Docs. (3years);Total Refs.;Total Cites (3years);Citable Docs. (3years);"
    "Cites / Doc. (2years);Ref. / Doc.;Country;Publisher;Categories"
)
JCS_HEADER = "Rank;Full Journal Title;Total Cites;;Journal Impact Factor;Eigenfactor Score;;"


@dataclass(frozen=True)
class Ranking:
    """One ranking: its name, the prefix of its files and its header line."""

    name: str
    file_prefix: str
    header: str

    @property
    def raw_names(self) -> list[str]:
        return self.header.split(";")

    @property
    def columns(self) -> list[str]:
        return unique_names([normalize_header_text(h, i) for i, h in enumerate(self.raw_names)])


# Fields that a file may have beside a ranking's own columns.
SPARE_FIELDS = 16

SCIMAGO = Ranking("scimago", "scimago_", SCIMAGO_HEADER)
JCS = Ranking("jcs", "jcs_", JCS_HEADER)
RANKINGS = (SCIMAGO, JCS)


def of_ranking(lines: DataFrame, ranking: Ranking) -> DataFrame:
    """The lines of one ranking's files."""
    return lines.where(F.col("file_name").startswith(ranking.file_prefix))


def _places(lines: DataFrame, ranking: Ranking) -> DataFrame:
    """For each file with a header: the ``places`` of the ranking's columns in its lines, from 0.

    Columns without a name are told apart by their order. A named column that a file lacks,
    or has out of reach, is an error.
    """
    numbered = iter(range(1, len(ranking.columns) + 1))
    wanted = [name if raw else f"#{next(numbered)}" for raw, name in zip(ranking.raw_names, ranking.columns, strict=True)]

    def name(raw: Column, i: Column) -> Column:
        unnamed = F.size(F.filter(F.slice("raw", F.lit(1), i + 1), F.isnull))
        return F.when(raw.isNull(), F.concat(F.lit("#"), unnamed)).otherwise(normalize_header(raw, i))

    headers = lines.where("line_no = 1").groupBy("file_name").agg(split_quoted(F.first("line")).alias("raw"))
    names = F.slice(F.transform("raw", name), F.lit(1), F.lit(len(wanted) + SPARE_FIELDS))
    headers = headers.select("file_name", names.alias("names"))
    lost = F.array_except(F.lit([column for column in wanted if column[0] != "#"]), "names")
    places = F.transform(F.lit(wanted), lambda column: (F.array_position("names", column) - 1).cast("int"))
    error = F.raise_error(F.concat(F.lit("no column "), F.array_join(lost, ", "), F.lit(" in "), "file_name"))
    return headers.select("file_name", F.when(F.size(lost) == 0, places).otherwise(error).alias("places"))


def data_rows(lines: DataFrame, ranking: Ranking) -> DataFrame:
    """One row per data line (line_no above 1): line_id, file_name and every field as
    text under its normalised header name, wherever its file's header puts it. A file
    without a header line has the ranking's usual order."""
    own = of_ranking(lines, ranking)
    usual = F.lit(list(range(len(ranking.columns))))
    parsed = split_fields(F.col("line"), [f"f{i}" for i in range(len(ranking.columns) + SPARE_FIELDS)])
    rows = own.where(F.col("line_no") > 1).join(_places(own, ranking), "file_name", "left")
    # As the row of a generator a line is parsed once, whatever is asked of its fields.
    rows = rows.select("line_id", "file_name", F.explode(F.array(parsed)).alias("f"), F.coalesce("places", usual).alias("places"))
    rows = rows.select("line_id", "file_name", F.array("f.*").alias("fields"), "places")
    columns = (F.get("fields", F.get("places", F.lit(i))).alias(name) for i, name in enumerate(ranking.columns))
    return rows.select("line_id", "file_name", *columns)


def read_ranking(spark: SparkSession, path: str, ranking: Ranking, encoding: str = "utf-8") -> DataFrame:
    """The lines of a ranking's CSV files (a file, folder or pattern), as the jobs take them.

    Each file is read whole by one task, which numbers its lines; a ranking has some ten
    thousand. Files keep their names behind the ranking's prefix.
    """
    files = spark.read.format("binaryFile").load(path)
    text = F.regexp_replace(F.decode("content", encoding), "^\ufeff|\r?\n$", "")
    name = F.concat(F.lit(ranking.file_prefix), F.regexp_extract("path", "[^/]*$", 0))
    numbered = files.select(name.alias("file_name"), "path", F.posexplode(F.split(text, "\r?\n")).alias("line_no", "line"))
    line_id = F.xxhash64("path", "line_no")
    return numbered.select(line_id.alias("line_id"), "file_name", (F.col("line_no") + 1).cast("long").alias("line_no"), "line")


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field of every file: file_name, position, raw_header, normalized.

    The header is split on separators outside quoted sections, keeping trailing blank
    names; quoted names lose their quotes and doubled quotes become one.
    """
    headers = lines.where(F.col("line_no") == 1)
    fields = headers.select("file_name", F.posexplode(split_quoted(F.col("line"))).alias("position", "raw_header"))
    return fields.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        "raw_header",
        normalize_header(F.col("raw_header"), F.col("position")).alias("normalized"),
    )
