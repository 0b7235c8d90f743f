"""Tables stored as folders of part files give what the same table in one file gives."""

from __future__ import annotations

import pytest

from ledgerlens.plans import streams, topics
from tests.compare import rows_of_spark

TABLES = ["account_holders", "bank_txns", "posts", "txn_topic"]


@pytest.fixture(scope="module")
def folder(spark, sf0001):
    from ledgerlens.session import work_dir

    target = work_dir(spark, "tables")
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize(
    "job",
    [
        topics.topic_offset_ranges,
        topics.decode_txn_topic,
        topics.quarantine_bad_payloads,
        topics.duplicate_topic_payloads,
        streams.decide_topic_stream,
        streams.replay_topic_decisions,
        streams.decide_txns_file_stream,
        streams.decision_counts_stream,
        streams.posts_per_author_stream,
    ],
    ids=lambda job: job.__name__,
)
def test_folder_equals_file(spark, sf0001, folder, job):
    want = rows_of_spark(job(spark, sf0001))
    assert want and rows_of_spark(job(spark, folder)) == want


def test_enriched_stream_over_a_folder(spark, sf0001, folder):
    want, got = (rows_of_spark(streams.enrich_stream_current_holders(spark, d).drop("batch_id")) for d in (sf0001, folder))
    assert want and got == want
