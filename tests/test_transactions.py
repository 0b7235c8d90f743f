"""Transaction jobs against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import transactions as T
from tests.compare import assert_same_rows, plan_text, rows_of_sql

CASES = [
    ("decide_txns_batch", T.DECIDED_TXNS_SQL),
    ("enrich_txns", T.ENRICHED_TXNS_SQL),
    ("union_rule_hits", T.RULE_HITS_SQL),
    ("concat_customer_decisions", T.CUSTOMER_DECISION_TEXT_SQL),
    ("lookup_holders_for_txns", T.LOOKUP_HOLDERS_SQL),
    ("unmatched_txns", T.UNMATCHED_TXNS_SQL),
    ("dedupe_txns", T.DISTINCT_TXNS_SQL),
    ("decide_distinct_txns", T.DECIDED_DISTINCT_TXNS_SQL),
    ("overdraft_hits", T.OVERDRAFT_HITS_SQL),
    ("loan_offer_customers", T.LOAN_OFFER_CUSTOMERS_SQL),
    ("debt_renegotiation_customers", T.DEBT_RENEGOTIATION_CUSTOMERS_SQL),
    ("decision_counts", T.DECISION_COUNTS_SQL),
    ("decision_counts_by_tier", T.DECISION_COUNTS_BY_TIER_SQL),
    ("approx_distinct_customers_by_decision", T.DISTINCT_CUSTOMERS_BY_DECISION_SQL),
    ("validate_txns", T.TXN_PROBLEMS_SQL),
    ("validate_holders", T.HOLDER_PROBLEMS_SQL),
    ("rule_change_impact", T.RULE_CHANGE_IMPACT_SQL),
    ("customer_rule_hit_counts", T.CUSTOMER_RULE_HIT_COUNTS_SQL),
]


@pytest.mark.parametrize("name, sql", CASES)
def test_against_sql_sf001(spark, sf001, duck001, name, sql):
    assert_same_rows(getattr(T, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name, sql", CASES)
def test_against_sql_odd(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(T, name)(spark, odd), duck_odd, sql)


def test_attach_customer_decisions_small(spark, sf0001):
    from tests.compare import duckdb_over

    assert_same_rows(T.attach_customer_decisions(spark, sf0001), duckdb_over(sf0001), T.ATTACHED_CUSTOMER_DECISIONS_SQL)


def test_attach_customer_decisions_by_digest(spark, sf001, duck001):
    """At sf0.01 the texts total over a gigabyte, so rows are compared by a digest."""
    from pyspark.sql import functions as F

    df = T.attach_customer_decisions(spark, sf001)
    got = df.groupBy("cod_cli", F.md5("decision").alias("h")).count().collect()
    want = rows_of_sql(
        duck001, f"SELECT cod_cli, md5(decision) AS h, COUNT(*) FROM ({T.ATTACHED_CUSTOMER_DECISIONS_SQL}) GROUP BY 1, 2"
    )
    from collections import Counter

    assert Counter(tuple(r) for r in got) == want


def test_every_message_accounted_for(spark, odd, duck_odd):
    joined = T.enrich_txns(spark, odd).count()
    dropped = T.unmatched_txns(spark, odd).count()
    assert joined + dropped == duck_odd.execute("SELECT COUNT(*) FROM bank_txns").fetchall()[0][0]


def test_approx_counts_within_bounds(spark, sf001, duck001):
    exact = dict(duck001.execute(T.DISTINCT_CUSTOMERS_BY_DECISION_SQL).fetchall())
    got = {r.decision: r.customers for r in T.approx_distinct_customers_by_decision(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 100 else abs(got[k] - v) <= 0.05 * v


def test_flagship_plan_broadcasts_and_stays_in_the_jvm(spark, sf001):
    import re

    plan = plan_text(T.decide_txns_batch(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"(?<!Broadcast)Exchange", plan)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_counts_pre_aggregate_before_the_join(spark, sf001):
    plan = plan_text(T.decision_counts(spark, sf001))
    assert plan.index("HashAggregate") < plan.index("BroadcastHashJoin") or "partial_count" in plan


def test_large_dimension_falls_back_to_shuffle_join(spark, sf001, duck001):
    """Beyond Spark's size threshold the dimension is not broadcast; the result is unchanged."""
    from ledgerlens.operators import decisions

    txns, holders = T.txns(spark, sf001), T.holders(spark, sf001)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decided = decisions.decide_txns(txns, holders)
        assert "SortMergeJoin" in plan_text(decided)
        assert_same_rows(decided, duck001, T.DECIDED_TXNS_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.fixture()
def no_broadcast_by_size(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_distinct_decisions_shuffle_messages_once(spark, sf001, duck001, no_broadcast_by_size):
    """One shuffle by customer serves both for removing copies and for the join."""
    decided = T.decide_distinct_txns(spark, sf001)
    messages = plan_text(decided, "simple").split("SortMergeJoin")[1].split("FileScan")[0]
    assert messages.count("Exchange hashpartitioning") == 1
    assert_same_rows(decided, duck001, T.DECIDED_DISTINCT_TXNS_SQL)


def test_distinct_decisions_of_busy_and_other_customers(spark, no_broadcast_by_size):
    """Repeated messages, nulls, NaN, both zeros and unknown customers, for more customers than count as busiest."""
    from pyspark.sql import functions as F

    from ledgerlens.operators import decisions
    from ledgerlens.schemas import ACCOUNT_HOLDERS, BANK_TXNS

    odd = [("1", -0.0, 1, "d", 0.0), ("1", 0.0, 1, "d", -0.0), ("1", float("nan"), 1, "d", None), ("1", float("nan"), 1, "d", None), ("1", 5.0, None, "e", 1.0)]
    rows = spark.createDataFrame([(None, *r) for r in odd], BANK_TXNS).drop("id")
    ids = spark.range(1202).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    busy = spark.range(2000).select(F.lit(7).cast("long"), F.lit("1"), (F.col("id") % 900).cast("double"), F.lit(1), F.lit("d"), F.lit(3.0))
    txns = ids.crossJoin(rows).union(busy)
    holders = spark.createDataFrame([(i, f"n{i}", 20 + i % 20, "g", "c", "Ricão", i) for i in range(1, 1200)], ACCOUNT_HOLDERS)
    found = [str(r) for r in decisions.decide_distinct(txns, holders).collect()]  # the text tells the zeros apart
    assert len(found) == 1199 * 3 + 900
    assert sorted(found) == sorted(str(r) for r in decisions.decide_txns(txns.distinct(), holders).collect())
