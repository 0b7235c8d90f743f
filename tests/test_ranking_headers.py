"""Ranking files whose headers differ, and the CSV files themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import journals as P
from ledgerlens.session import local_path
from ledgerlens.sources.rankings import JCS, SCIMAGO, data_rows
from tests.compare import rows_of_spark

SCHEMA = "line_id long, file_name string, line_no long, line string"


def lines_of(spark, **files):
    rows = [(100 * n + i, f"jcs_{name}", i + 1, line) for n, (name, text) in enumerate(files.items()) for i, line in enumerate(text)]
    return spark.createDataFrame(rows, SCHEMA)


def test_columns_are_found_by_each_files_own_header(spark):
    # Made-up journals for the test.
    usual = [JCS.header, '1;"Acta; ""A""";12;x;1,5;0.1;y;z', "2;Beta;;;Not Available;;;"]
    moved = ["New;;Full Journal Title;Rank;Journal Impact Factor;;Total Cites;Eigenfactor Score;", 'n;x;"Acta; ""A""";1;1,5;y;12;0.1;z', "n;;Beta;2;Not Available"]
    lines = lines_of(spark, usual=usual, moved=moved, bare=usual).where("file_name <> 'jcs_bare' or line_no > 1")
    rows = data_rows(lines, JCS).drop("line_id")
    by_file = [rows_of_spark(rows.where(F.col("file_name") == f"jcs_{name}").drop("file_name")) for name in ("usual", "moved", "bare")]
    assert by_file[0] == by_file[1] == by_file[2] and ("1", 'Acta; "A"', "12", "x", "1,5", "0.1", "y", "z") in by_file[0]


def test_missing_column_is_an_error(spark):
    lines = lines_of(spark, short=["Rank;Total Cites;;Journal Impact Factor;Eigenfactor Score;;", "1;2;;3;4;;"])
    with pytest.raises(Exception, match="no column full_journal_title in jcs_short"):
        data_rows(lines, JCS).collect()


def test_matching_the_csv_files_themselves(spark, sf001, duck001, scratch):
    folder = local_path(scratch)
    for ranking in (SCIMAGO, JCS):
        os.makedirs(f"{folder}/{ranking.name}")
        found = duck001.execute("SELECT file_name, line FROM ranking_lines WHERE starts_with(file_name, ?) ORDER BY file_name, line_no", [ranking.file_prefix]).fetchall()
        for name in {name for name, _ in found}:
            with open(f"{folder}/{ranking.name}/{name}", "w", encoding="utf-8", newline="") as file:
                file.writelines(f"{line}\r\n" for own, line in found if own == name)
    got = P.match_ranking_files(spark, f"{folder}/scimago", f"{folder}/jcs/*.csv", f"{folder}/out.csv")
    assert rows_of_spark(got) == rows_of_spark(P.journals_matched(spark, sf001)) and os.path.exists(f"{folder}/out.csv")
