"""Physical plans: filters reach the scan, columns are pruned, aggregation happens before
joins, and only payload decoding leaves the JVM."""

from __future__ import annotations

import re
from ledgerlens.operators.topics import decode_records, valid_rows
from ledgerlens.plans import  topics, transactions
from tests.compare import plan_text


def scans(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_rule_filters_reach_the_scan(spark, sf001):
    plan = plan_text(transactions.overdraft_hits(spark, sf001))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,1)]" in plan
    plan = plan_text(transactions.loan_offer_customers(spark, sf001))
    assert "GreaterThanOrEqual(score_credito,300)" in plan and "EqualTo(tipo_conta_corrente,Ricão)" in plan


def test_counts_read_only_the_columns_they_need(spark, sf001):
    plan = plan_text(transactions.decision_counts(spark, sf001))
    assert "struct<id:bigint,operation_value:double,type:int,account_balance:double>" in scans(plan)
    assert not any("agency" in s or "date" in s for s in scans(plan))
    assert not any("nome" in s or "gerente_conta" in s for s in scans(plan))


def test_customer_texts_aggregate_before_the_join(spark, sf001):
    plan = plan_text(transactions.concat_customer_decisions(spark, sf001))
    join = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join:]
    physical = plan.split("\n\n")[0]
    assert physical.index("BroadcastHashJoin") < physical.rindex("HashAggregate")


def test_lookup_joins_distinct_ids(spark, sf001):
    plan = plan_text(transactions.lookup_holders_for_txns(spark, sf001))
    assert "LeftSemi" in plan and "HashAggregate" in plan
    assert "struct<id:bigint>" in scans(plan)


def test_decoding_runs_once(spark, sf001):
    plan = plan_text(valid_rows(decode_records(topics.topic_records(spark, sf001))))
    assert plan.count("ArrowEvalPython (") == 1


def test_hot_customer_is_split_when_not_broadcast(spark, sf001, duck001):
    """Beyond the broadcast bound, the busiest customer's partition is split across tasks
    at run time, and the result is unchanged."""
    from ledgerlens.operators.decisions import decide_txns
    from ledgerlens.sources.tables import read_table
    from tests.compare import assert_same_rows

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        txns = read_table(spark, sf001, "bank_txns").repartition(8)
        decided = decide_txns(txns, read_table(spark, sf001, "account_holders"))
        decided.collect()
        final = plan_text(decided, "simple")
        assert "SortMergeJoin(skew=true)" in final
        assert_same_rows(decided, duck001, transactions.DECIDED_TXNS_SQL)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
