"""Jobs that store usable rows and rows set aside in one pass, and envelope documents of any size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import topics, transactions
from ledgerlens.sinks import outcomes
from ledgerlens.sources import envelopes
from tests.compare import plan_text, rows_of_spark


def test_rows_are_computed_once_and_stored_by_outcome(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(i):
        seen.add(1)
        return i

    rows = spark.range(100).select(noted("id").alias("i"))
    stored = outcomes.store(rows, F.when(F.col("i") % 10 == 0, F.lit("tenth")), f"{scratch}/rows")
    assert stored.usable().count() == 90 and {tuple(r) for r in stored.set_aside().collect()} == {(i, "tenth") for i in range(0, 100, 10)}
    assert seen.value == 100
    empty = outcomes.store(rows.limit(0), F.lit("tenth"), f"{scratch}/none")
    assert empty.all().isEmpty() and empty.usable().columns == ["i"]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_nothing_is_lost_between_results_and_rows_set_aside(spark, scratch, request, folder):
    tables = request.getfixturevalue(folder)
    messages = transactions.txns(spark, tables)
    transactions.encode_txns_avro(spark, tables, f"{scratch}/encoded")
    encoded = spark.read.parquet(f"{scratch}/encoded")
    assert encoded.count() == messages.count()
    aside = encoded.where("outcome <> 'usable'").select("message.*")
    assert rows_of_spark(aside) == rows_of_spark(transactions.txns_not_encodable(spark, tables))

    topics.decode_txn_topic(spark, tables, f"{scratch}/decoded")
    decoded = spark.read.parquet(f"{scratch}/decoded")
    bad = topics.quarantine_bad_payloads(spark, tables)
    assert rows_of_spark(decoded.where("outcome <> 'usable'").select(*bad.columns)) == rows_of_spark(bad)
    assert decoded.count() == topics.topic_records(spark, tables).count()

    transactions.branch_daily_report(spark, tables, f"{scratch}/distinct")
    assert spark.read.parquet(f"{scratch}/distinct").count() == transactions.dedupe_txns(spark, tables).count()


def test_envelope_of_200_mebibytes(spark):
    # A made-up document of records with a mebibyte of white space in each.
    record = '{"id":7,"operation_value":2.0,"type":1' + " " * (1 << 20) + "}"
    body = F.concat(F.lit('{"customers":['), F.repeat(F.lit(record + ","), 199), F.lit('{"id":1.0}]}'))
    rows = envelopes.contents(spark.range(1).select(F.lit(1).alias("doc_id"), body.alias("body"))).collect()
    assert sorted(r.position for r in rows) == list(range(200))
    assert all((r.id, r.operation_value, r.type, r.element_valid, r.reason) == ((7, 2.0, 1, True, None) if r.position < 199 else (None, None, None, False, None)) for r in rows)


def test_documents_are_parsed_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/txn_envelopes.parquet")
    plan = plan_text(envelopes.elements(docs), "simple")
    assert plan.count("from_json") == 2  # as a field and in brackets
