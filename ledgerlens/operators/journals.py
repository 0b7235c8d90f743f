"""Journal-ranking cleaning and reconciliation.

Each ranking side is reduced to distinct rows before the join (small, shuffled once),
and the join key is the Unicode lower-cased title, which is still an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import PLAIN_DECIMAL, parse_decimal, parse_float, replace_decimal_comma
from ledgerlens.sources.rankings import JCS, SCIMAGO, data_rows

# Numeric fields checked for readability: (ranking, column, decimal comma replaced first).
NUMERIC_FIELDS = [
    (SCIMAGO, "sjr", True),
    (SCIMAGO, "cites_doc_(2years)", True),
    (SCIMAGO, "ref_doc", True),
    (JCS, "total_cites", True),
    (JCS, "journal_impact_factor", True),
    (JCS, "eigenfactor_score", False),
]


def scimago_values(lines: DataFrame) -> DataFrame:
    """Distinct (title, type, scimago_value) of SCImago rows with an SJR field."""
    rows = data_rows(lines, SCIMAGO).where(F.col("sjr").isNotNull())
    return rows.select("title", "type", parse_decimal(F.col("sjr")).alias("scimago_value")).distinct()


def jcs_values(lines: DataFrame) -> DataFrame:
    """Distinct (full_journal_title, jcs_value) of JCS rows."""
    rows = data_rows(lines, JCS)
    return rows.select("full_journal_title", parse_decimal(F.col("journal_impact_factor")).alias("jcs_value")).distinct()


def matched(lines: DataFrame) -> DataFrame:
    """Distinct (title, type, scimago_value, jcs_value) for titles in both rankings,
    compared after lower-casing; title and type as SCImago writes them."""
    sci = scimago_values(lines).withColumn("k", F.lower("title"))
    jcs = jcs_values(lines).withColumn("k", F.lower("full_journal_title"))
    return sci.join(jcs, "k").select("title", "type", "scimago_value", "jcs_value").distinct()


def unmatched_titles(lines: DataFrame) -> DataFrame:
    """JCS titles (as written) with no SCImago title equal after lower-casing, with the
    number of JCS rows carrying each; a null title forms one row."""
    sci_keys = data_rows(lines, SCIMAGO).select(F.lower("title").alias("k")).where(F.col("k").isNotNull()).distinct()
    jcs = data_rows(lines, JCS).select("full_journal_title")
    counted = jcs.groupBy("full_journal_title").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counted.withColumn("k", F.lower("full_journal_title"))
    return keyed.join(sci_keys, "k", "left_anti").select("full_journal_title", "n_rows")


def sjr_decimals(lines: DataFrame) -> DataFrame:
    """Per SCImago line: line_id, title, the SJR text and its two-place decimal."""
    rows = data_rows(lines, SCIMAGO)
    return rows.select("line_id", "title", F.col("sjr").alias("sjr_raw"), parse_decimal(F.col("sjr")).alias("scimago_value"))


def jcs_floats(lines: DataFrame) -> DataFrame:
    """Per JCS line: line_id, title and its three numbers as 32-bit floats."""
    rows = data_rows(lines, JCS)
    return rows.select(
        "line_id",
        "full_journal_title",
        parse_float(F.col("total_cites"), comma=True).alias("total_cites"),
        parse_float(F.col("journal_impact_factor")).alias("journal_impact_factor"),
        parse_float(F.col("eigenfactor_score")).alias("eigenfactor_score"),
    )


def unparsable_values(lines: DataFrame) -> DataFrame:
    """One row per data line and numeric field whose text is not a plain decimal number
    after the decimal-comma fix: line_id, file_name, column and the raw text."""
    parts = []
    for ranking in (SCIMAGO, JCS):
        fields = [(col, comma) for r, col, comma in NUMERIC_FIELDS if r is ranking]
        entries = [
            F.struct(
                F.lit(col).alias("column"),
                F.col(f"`{col}`").alias("raw"),
                (replace_decimal_comma(F.col(f"`{col}`")) if comma else F.col(f"`{col}`")).alias("fixed"),
            )
            for col, comma in fields
        ]
        rows = data_rows(lines, ranking).select("line_id", "file_name", F.inline(F.array(*entries)))
        parts.append(rows)
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("raw").isNotNull() & ~F.col("fixed").rlike(PLAIN_DECIMAL)).select("line_id", "file_name", "column", "raw")


def wide(lines: DataFrame) -> DataFrame:
    """Every JCS row with its cleaned columns, left-joined on the exact title to the
    cleaned SCImago rows (duplicate titles fan out). Numbers become 32-bit floats after
    the decimal-comma fix; text that is not a number becomes null."""
    jcs = data_rows(lines, JCS).select(
        F.col("rank").alias("Rank_JCS"),
        F.col("full_journal_title").alias("Title_JCS"),
        parse_float(F.col("total_cites"), comma=True).alias("Total_Cites"),
        parse_float(F.col("journal_impact_factor")).alias("Journal_Impact_Factor"),
        parse_float(F.col("eigenfactor_score")).alias("Eigenfactor_Score"),
    )
    sci = data_rows(lines, SCIMAGO).select(
        F.col("rank").alias("Rank_SCI"),
        F.col("title").alias("Title_SCI"),
        F.col("type").alias("Type"),
        parse_float(F.col("sjr"), comma=True).alias("SJR"),
        F.col("sjr_best_quartile").alias("SJR_Best_Quartile"),
        F.col("h_index").alias("H_index"),
        F.col("`total_docs_(2020)`").alias("Total_Docs_(2020)"),
        F.col("`total_docs_(3years)`").alias("Total_Docs_3_years"),
        F.col("total_refs").alias("Total_Refs"),
        F.col("`total_cites_(3years)`").alias("Total_Cites_3_years"),
        F.col("`citable_docs_(3years)`").alias("Citable_Docs_3_years"),
        parse_float(F.col("`cites_doc_(2years)`"), comma=True).alias("Cites_Doc_2_years"),
        parse_float(F.col("ref_doc"), comma=True).alias("Ref_Doc"),
        F.col("sourceid").alias("Sourceid"),
        F.col("issn").alias("Issn"),
        F.col("country").alias("Country"),
        F.col("publisher").alias("Publisher"),
        F.col("categories").alias("Categories"),
    )
    return jcs.join(sci, jcs["Title_JCS"] == sci["Title_SCI"], "left")


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """The narrowest type all non-null texts of each column fit: int, bigint, double or
    string; a column without any text is a string. One aggregation over the data; one row per column with its type."""
    checks = []
    for c in columns:
        col = F.col(f"`{c}`")
        for t in ("int", "bigint", "double"):
            # Null for a null text, which the minimum leaves out.
            fits = F.when(col.isNotNull(), col.try_cast(t).isNotNull().cast("int"))
            checks.append(F.min(fits).alias(f"{c}|{t}"))
    row = df.agg(*checks)
    entries = []
    for c in columns:
        chosen = F.when(F.col(f"`{c}|int`") == 1, F.lit("int"))
        chosen = chosen.when(F.col(f"`{c}|bigint`") == 1, F.lit("bigint"))
        chosen = chosen.when(F.col(f"`{c}|double`") == 1, F.lit("double")).otherwise(F.lit("string"))
        entries.append(F.struct(F.lit(c).alias("column"), chosen.alias("inferred_type")))
    return row.select(F.inline(F.array(*entries)))
