"""Decision rules: profiles, thresholds, null and NaN handling, message order."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.functions.rules import LAB, STREAM, TABLE
from ledgerlens.operators.decisions import attach_customer_decisions, concat_customer_decisions, decide, decide_txns
from tests.compare import plan_text

O, L, D = rules.MSG_OVERDRAFT, rules.MSG_LOAN_OFFER, rules.MSG_DEBT_RENEGOTIATION
NAN = float("nan")

STREAM_ROW = "type int, operation_value double, account_balance double, idade int, tipo_conta_corrente string, score_credito int"


def decisions_of(spark, rows, schema, profile):
    df = spark.createDataFrame(rows, schema)
    return [r.decision for r in decide(df, profile).collect()]


def test_messages_are_composed_unicode():
    for m in (O, L, D, rules.PREMIUM_TIER):
        assert unicodedata.is_normalized("NFC", m)


@pytest.mark.parametrize(
    "row, expected",
    [
        ((1, 100.0, 100.0, 29, "Povão", 201), "N/A"),
        ((1, 100.01, 100.0, 29, "Ricão", 299), O),
        ((0, 500.0, 100.0, 29, "Ricão", 300), L),
        ((0, 1.0, 100.0, 29, "Ricao", 900), "N/A"),
        ((0, 1.0, 100.0, 29, "Povão", 200), D),
        ((1, 500.0, 100.0, 30, "Ricão", 300), f"{O}/{L}/{D}"),
        ((1, None, 100.0, None, "Povão", 150), D),
        ((1, NAN, 100.0, 20, "Ricão", None), "N/A"),
        ((1, 100.0, NAN, 20, "Ricão", None), "N/A"),
        ((1, 500.0, 100.0, 40, "Ricão ", 900), f"{O}/{D}"),
        ((1, 500.0, 100.0, 40, unicodedata.normalize("NFD", "Ricão"), 900), f"{O}/{D}"),
        ((None, 500.0, 100.0, 20, "RICÃO", 500), "N/A"),
    ],
)
def test_stream_profile_edges(spark, row, expected):
    assert decisions_of(spark, [row], STREAM_ROW, STREAM) == [expected]


def test_worked_examples(spark):
    """Two messages per profile whose decisions were worked out by hand."""
    assert decisions_of(spark, [(0, 20.0, 75.5, 31, "Povão", 450), (1, 90.0, 15.0, 64, "Chefão", 210)], STREAM_ROW, STREAM) == [
        D,
        f"{O}/{D}",
    ]
    lab_schema = "tipo_op string, trans_value double, saldo_cli double, idade int, tipo_conta_corrente string, score_credito int"
    lab_rows = [("Deposito", 40.0, 500.0, 47, "Chefão", 120), ("Saque", 61.0, 9.5, 52, "Povão", 180)]
    assert decisions_of(spark, lab_rows, lab_schema, LAB) == [D, f"{O}/{D}"]


def test_lab_and_table_thresholds(spark):
    lab_schema = "tipo_op string, trans_value double, saldo_cli double, idade int, tipo_conta_corrente string, score_credito int"
    got = decisions_of(spark, [("saque", 9.0, 1.0, 20, "Ricão", 700), ("Saque", 9.0, 1.0, 20, "Ricão", 699)], lab_schema, LAB)
    assert got == [L, O]
    table_schema = "type int, operation_value double, account_balance double, age int, account_type string, score int"
    rows = [(1, 2.0, 1.0, 20, "Ricao", 30), (0, 2.0, 1.0, 20, "Ricão", 30), (0, 2.0, 1.0, 20, "Ricao", 10)]
    assert decisions_of(spark, rows, table_schema, TABLE) == [f"{rules.MSG_OVERDRAFT_EN}/{L}", "N/A", D]


TXNS = "id bigint, agency string, operation_value double, type int, date string, account_balance double"
HOLDERS = "cod_cli bigint, nome string, idade int, gerente_conta string, conta_corrente string, tipo_conta_corrente string, score_credito int"


def test_customer_grain_versus_message_grain(spark):
    """One 40-year-old customer with an overdraft and a deposit: per message O/D and D;
    per customer O/D/D on both rows."""
    # Made-up customer and messages for the test.
    txns = spark.createDataFrame([(7, "0001", 50.0, 1, "2026-01-01 00:00:00", 10.0), (7, "0001", 5.0, 0, "2026-01-01 00:00:01", 10.0)], TXNS)
    holders = spark.createDataFrame([(7, "Ana", 40, "G", "12345-6", "Povão", 500)], HOLDERS)
    per_message = sorted(r.decision for r in decide_txns(txns, holders).collect())
    assert per_message == sorted([f"{O}/{D}", D])
    per_customer = [r.decision for r in attach_customer_decisions(txns, holders).collect()]
    assert per_customer == [f"{O}/{D}/{D}"] * 2
    texts = concat_customer_decisions(txns, holders).collect()
    assert [(r.cod_cli, r.decision) for r in texts] == [(7, f"{O}/{D}/{D}")]


def test_empty_and_unknown_batches_keep_schema(spark):
    # Made-up customer and messages for the test.
    holders = spark.createDataFrame([(7, "Ana", 40, "G", "12345-6", "Povão", 500)], HOLDERS)
    empty = spark.createDataFrame([], TXNS)
    unknown = spark.createDataFrame([(8, "0001", 1.0, 0, "2026-01-01 00:00:00", 1.0), (None, "0001", 1.0, 0, "d", 1.0)], TXNS)
    for batch in (empty, unknown):
        out = decide_txns(batch, holders)
        assert out.count() == 0
        assert out.columns[-1] == "decision" and len(out.columns) == 14


def test_descending_ids_attach_by_customer(spark):
    """Decisions attach by customer code whatever the row order, and a first row with no
    hit keeps N/A."""
    # Made-up customers and messages for the test.
    txns = spark.createDataFrame(
        [(3, "a", 1.0, 0, "d", 5.0), (2, "a", 9.0, 1, "d", 5.0), (1, "a", 1.0, 0, "d", 5.0)], TXNS
    )
    holders = spark.createDataFrame(
        [(1, "x", 20, "g", "11111-1", "Povão", 900), (2, "y", 20, "g", "11111-1", "Povão", 900), (3, "z", 20, "g", "11111-1", "Povão", 100)],
        HOLDERS,
    )
    got = {r.id: r.decision for r in attach_customer_decisions(txns, holders).collect()}
    assert got == {1: "N/A", 2: O, 3: D}


def test_decision_is_one_expression_without_shuffle(spark):
    df = spark.range(3).select(F.lit(1).alias("type"), F.lit(2.0).alias("operation_value"), F.lit(1.0).alias("account_balance"),
                                F.lit(30).alias("idade"), F.lit("Ricão").alias("tipo_conta_corrente"), F.lit(500).alias("score_credito"))
    plan = plan_text(decide(df, STREAM))
    assert "Exchange" not in plan and "Python" not in plan
