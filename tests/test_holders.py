"""The customer master after its change feed."""

from __future__ import annotations

import pytest

from ledgerlens.operators.holders import apply_changes
from ledgerlens.plans import holders as H
from ledgerlens.sinks.tables import VersionedParquetTable
from ledgerlens.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("con, folder", [("duck001", "sf001"), ("duck_odd", "odd")])
def test_changes_against_sql(spark, request, con, folder):
    assert_same_rows(H.apply_holder_changes(spark, request.getfixturevalue(folder)), request.getfixturevalue(con), H.CURRENT_HOLDERS_SQL)


def test_applying_the_feed_again_changes_nothing(spark, sf001, scratch):
    once = H.apply_holder_changes(spark, sf001, VersionedParquetTable(f"{scratch}/holders"), f"{scratch}/unusable")
    again = apply_changes(once, read_table(spark, sf001, "holder_changes"))
    assert rows_of_spark(again) == rows_of_spark(once)
    changes = read_table(spark, sf001, "holder_changes")
    unusable = changes.where("cod_cli is null or op is null or op not in ('upsert', 'delete')")
    assert spark.read.parquet(f"{scratch}/unusable").count() == unusable.count()


def test_order_deletes_and_nulls(spark):
    from ledgerlens.schemas import ACCOUNT_HOLDERS

    # Made-up customers and changes for the test.
    holders = spark.createDataFrame([(i, f"n{i}", 20, "g", "c", "t", 1) for i in range(1, 5)], ACCOUNT_HOLDERS)
    rows = [
        (4, "2026-01-02", "upsert", 1, "new", None),
        (3, "2026-01-03", "delete", 2, None, None),
        (2, "2026-01-03", "upsert", 2, "gone", 5),
        (1, "2026-01-04", "upsert", 2, "back", 5),
        (5, "2026-01-01", "delete", 3, None, None),
        (6, "2026-01-01", "Delete", 4, None, None),
        (7, "2026-01-01", "delete", 9, None, None),
        (8, "2026-01-01", "upsert", None, "nobody", 5),
    ]
    changes = spark.createDataFrame(rows, "change_id long, at string, op string, cod_cli long, nome string, idade int")
    changes = changes.selectExpr("*", "cast(at as timestamp) changed_at", "'g' gerente_conta", "'c' conta_corrente", "'t' tipo_conta_corrente", "1 score_credito")
    found = {r.cod_cli: (r.nome, r.idade) for r in apply_changes(holders, changes).collect()}
    assert found == {1: ("new", None), 2: ("back", 5), 4: ("n4", 20)}
