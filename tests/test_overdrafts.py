"""Bursts of overdraft attempts against a walk over each customer's attempts in time order."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import streams as S
from ledgerlens.plans import topics
from ledgerlens.session import local_path
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.overdrafts import ATTEMPTS, bursts

DAY = dt.timedelta(hours=24)


def walked(spark, folder):
    managers = {r.cod_cli: r.gerente_conta for r in read_table(spark, folder, "account_holders").collect()}
    times = topics.topic_records(spark, folder).select("partition", "offset", "timestamp").distinct()
    attempts = defaultdict(list)
    for r in topics.decode_txn_topic(spark, folder).join(times, ["partition", "offset"]).collect():
        amounts = (r.operation_value, r.account_balance)
        if r.type == 1 and r.id in managers and not any(a is None or math.isnan(a) for a in amounts) and amounts[0] > amounts[1]:
            attempts[r.id].append((r.timestamp, amounts[0] - amounts[1]))
    found = set()
    for customer, rows in attempts.items():
        rows.sort()
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i][0] - rows[i - 1][0] > DAY), len(rows)]
        for a, b in zip(cuts, cuts[1:]):
            found.add((customer, managers[customer], rows[a][0], rows[b - 1][0], b - a, max(x for _, x in rows[a:b])))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bursts_match_a_walk(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = S.overdraft_burst_alerts(spark, folder).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == walked(spark, folder)


def test_batches_in_any_order_and_restarts(spark, sf001, scratch):
    tables = f"{local_path(scratch)}/tables"
    read_table(spark, sf001, "account_holders").write.parquet(f"{tables}/account_holders.parquet")
    records = read_table(spark, sf001, "txn_topic")
    part = F.pmod(F.xxhash64("offset"), F.lit(3))
    for i in range(3):
        records.where(part == i).write.mode("append").parquet(f"{tables}/txn_topic.parquet")
        found = S.overdraft_burst_alerts(spark, tables, f"{scratch}/bursts")
    assert {tuple(r) for r in found.collect()} == walked(spark, sf001)
    assert S.overdraft_burst_alerts(spark, tables, f"{scratch}/bursts").count() == found.count()


def test_a_pause_of_exactly_a_day_continues_the_burst(spark):
    start = dt.datetime(2026, 3, 1, 12, 30)
    times = [start, start + DAY, start + 2 * DAY + dt.timedelta(microseconds=1)]
    # Made-up attempts for the test.
    attempts = spark.createDataFrame([(1, t.replace(minute=0, microsecond=0), t, t, 1, 5.0) for t in times], ATTEMPTS)
    holders = spark.createDataFrame([(1, "g")], "cod_cli long, gerente_conta string")
    assert sorted(r.attempts for r in bursts(attempts, holders).collect()) == [1, 2]
