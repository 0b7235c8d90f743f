"""Per-message and per-customer decisions, and decisions per micro-batch."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions import rules
from ledgerlens.operators.decisions import attach_customer_decisions, decide_txns
from ledgerlens.schemas import ACCOUNT_HOLDERS, BANK_TXNS
from tests.compare import rows_of_spark

O, D = rules.MSG_OVERDRAFT, rules.MSG_DEBT_RENEGOTIATION

txn = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["0001", "0002"]),
    st.one_of(st.none(), st.floats(0, 1000, allow_nan=False), st.just(float("nan"))),
    st.one_of(st.none(), st.integers(0, 2)),
    st.just("2026-01-01 00:00:00"),
    st.one_of(st.none(), st.floats(-100, 1000, allow_nan=False)),
)
holder = st.tuples(
    st.one_of(st.none(), st.integers(0, 90)),
    st.sampled_from(["Povão", "Ricão", "Chefão", "Ricao", "Ricão "]),
    st.one_of(st.none(), st.integers(0, 1000)),
)


def holders_frame(spark, attrs):
    rows = [(i + 1, f"n{i}", age, "g", "12345-6", tier, score) for i, (age, tier, score) in enumerate(attrs)]
    return spark.createDataFrame(rows, ACCOUNT_HOLDERS)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(holder, min_size=6, max_size=6), st.lists(txn, min_size=1, max_size=6, unique_by=lambda t: t[0]))
def test_grains_agree_when_customers_are_unique(spark, attrs, messages):
    holders = holders_frame(spark, attrs)
    txns = spark.createDataFrame(messages, BANK_TXNS)
    assert rows_of_spark(decide_txns(txns, holders)) == rows_of_spark(attach_customer_decisions(txns, holders))
