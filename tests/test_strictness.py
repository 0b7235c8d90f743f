"""Text that only looks like a value, and envelope elements that no message is made of."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_datetime_ntz
from ledgerlens.functions.text import parse_decimal, parse_double, parse_float, parse_grouped_decimal
from ledgerlens.operators.quality import ACCOUNT_NUMBER
from ledgerlens.plans import topics
from ledgerlens.sinks.topics import publish
from ledgerlens.sources.topics import Topic, read_topic


def test_final_line_break_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("2026-01-01 00:00:00\n", "1.5\n", "12345-6\n")], "t string, n string, a string").select(
        parse_datetime_ntz(F.col("t")),
        parse_decimal(F.col("n")),
        parse_double(F.col("n")),
        parse_float(F.col("n")),
        parse_grouped_decimal(F.col("n")),
        F.when(F.col("a").rlike(ACCOUNT_NUMBER), 1),
    )
    assert list(row.first()) == [None] * 6


def test_every_envelope_element_is_published_or_set_aside(spark, scratch):
    # Made-up documents, some broken on purpose.
    good = {"id": 1, "agency": "0001", "operation_value": 2.5, "type": 0, "date": "2026-01-01 00:00:00", "account_balance": 1}
    bodies = [
        json.dumps({"customers": [good, good | {"agency": None}, good | {"id": "x"}, {}, 5]}),
        json.dumps({"customers": [good]}) + " trailing",
        json.dumps({"customers": [good]}) + ", 1",
        json.dumps({"customers": [good]})[:-4],
        '{"customers": [], "customers": [%s]}' % json.dumps(good),
        "",
        "[]",
        " {} ",
    ]
    docs = spark.createDataFrame([(i, f"f{i}.json", body) for i, body in enumerate(bodies)], "doc_id long, file_name string, body string")
    docs.write.parquet(f"{scratch}/txn_envelopes.parquet")
    log = Topic("t", log_dir=f"{scratch}/log")
    sent = {(r.doc_id, r.position) for r in topics.publish_envelopes_to_topic(spark, scratch, log, f"{scratch}/aside").collect()}
    assert sent == {(0, 0), (4, 0)}
    aside = spark.read.parquet(f"{scratch}/aside").where("outcome <> 'usable'").collect()
    assert {(r.doc_id, r.position) for r in aside if r.outcome == "invalid_element"} == {(0, 1), (0, 2), (0, 3), (0, 4)}
    reasons = {r.doc_id: r.outcome for r in aside if r.outcome != "invalid_element"}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_json", 5: "not_json", 6: "no_customers_array", 7: "no_customers_array"}


def test_published_log_gives_every_message_a_place(spark, scratch):
    log = Topic("t", log_dir=f"{scratch}/log")
    for _ in range(2):
        publish(spark.range(50).repartition(3).select(F.encode(F.col("id").cast("string"), "utf-8").alias("value")), log)
    records = read_topic(spark, log)
    assert records.select("partition", "offset").dropna().distinct().count() == 100
    assert records.where("timestamp is null or topic <> 't'").isEmpty()
