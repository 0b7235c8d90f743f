"""Notebook-form transactions, the scored table and posts against reference SQL."""

from __future__ import annotations

import pytest
from tests.compare import assert_same_rows


def test_validate_posts(spark):
    from ledgerlens.operators.quality import flag_problems, post_checks

    # Made-up posts for the test.
    rows = [("Ana", "ok", 46023, "f1"), ("  ", "", None, "f1"), (None, " ", 0, "f2"), ("Bia", "Oi", -5, "f2")]
    df = spark.createDataFrame(rows, "nome string, postagem string, data int, src_file string")
    got = [r.problems for r in flag_problems(df, post_checks(), ["nome", "postagem", "data", "src_file"]).collect()]
    assert got == [["author_missing", "text_missing", "date_missing"], ["author_missing", "text_missing", "date_invalid"], ["date_invalid"]]


@pytest.mark.parametrize("con, folder", [("duck001", "sf001"), ("duck_odd", "odd")])
def test_posts_of_repeated_files_are_dropped_once(spark, request, con, folder):
    from ledgerlens.plans import posts

    assert_same_rows(posts.drop_repeated_post_files(spark, request.getfixturevalue(folder)), request.getfixturevalue(con), posts.DISTINCT_POST_FILES_SQL)


@pytest.mark.parametrize("con, folder", [("duck001", "sf001"), ("duck_odd", "odd")])
def test_branch_daily_report(spark, request, con, folder):
    from ledgerlens.plans import transactions

    found = {(r.agency, r.day): r[2:] for r in transactions.branch_daily_report(spark, request.getfixturevalue(folder)).collect()}
    want = {row[:2]: row[2:] for row in request.getfixturevalue(con).execute(transactions.BRANCH_DAILY_REPORT_SQL).fetchall()}
    assert found.keys() == want.keys()
    assert all(list(found[key]) == pytest.approx(list(want[key])) for key in want)
