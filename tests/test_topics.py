"""Topic decoding and JSON envelopes, checked against independent Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from ledgerlens.plans import topics as P
from tests.compare import assert_same_rows, rows_of_spark

INT32 = range(-(2**31), 2**31)


def _num(v):
    return None if v is None else float(v)


def _expected_envelopes(con):
    """json.loads over each body: valid documents, their valid elements, bad documents."""
    docs = con.execute("SELECT doc_id, file_name, body FROM txn_envelopes").fetchall()
    elements, bad = [], []
    for doc_id, file_name, body in docs:
        try:
            doc = json.loads(body)
        except ValueError:
            bad.append((doc_id, file_name, "not_json"))
            continue
        items = doc.get("customers") if isinstance(doc, dict) else None
        if not isinstance(items, list):
            bad.append((doc_id, file_name, "no_customers_array"))
            continue
        for pos, e in enumerate(items):
            if not isinstance(e, dict):
                continue
            ok = True
            for k in ("id", "type"):
                v = e.get(k)
                ok &= v is None or (type(v) is int and v in INT32)
            for k in ("operation_value", "account_balance"):
                v = e.get(k)
                ok &= v is None or (type(v) in (int, float))
            for k in ("agency", "date"):
                v = e.get(k)
                ok &= v is None or isinstance(v, str)
            if ok:
                elements.append(
                    (doc_id, pos, e.get("id"), e.get("agency"), _num(e.get("operation_value")), e.get("type"), e.get("date"), _num(e.get("account_balance")))
                )
    return elements, bad


def _norm(rows):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_envelopes_match_python_json(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = request.getfixturevalue("duck001" if scale == "sf001" else "duck_odd")
    elements, bad = _expected_envelopes(con)
    got = [tuple(r) for r in P.unwrap_txn_envelopes(spark, folder).collect()]
    assert _norm(got) == _norm(elements)
    assert Counter(tuple(r) for r in P.bad_envelopes(spark, folder).collect()) == Counter(bad)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_topic_split_is_exact(spark, request, scale):
    """Every record is decoded or quarantined, never both, and a decoded record
    re-encodes to its own payload."""
    from pyspark.sql import functions as F

    from ledgerlens.functions import avro
    from ledgerlens.schemas import TXN_RECORD

    folder = request.getfixturevalue(scale)
    records = P.topic_records(spark, folder)
    good = P.decode_txn_topic(spark, folder)
    bad = P.quarantine_bad_payloads(spark, folder)
    total = records.count()
    assert good.count() + bad.count() == total
    keys = good.select("partition", "offset").union(bad.select("partition", "offset"))
    assert keys.distinct().count() == total
    again = avro.with_encoded(good, TXN_RECORD, keep=["partition", "offset"], out="again")
    joined = again.join(records, ["partition", "offset"]).where(F.col("again") != F.col("value"))
    assert joined.count() == 0


def test_duplicates_and_offsets(spark, odd, duck_odd):
    assert_same_rows(P.duplicate_topic_payloads(spark, odd), duck_odd, P.DUPLICATE_PAYLOADS_SQL)
    assert_same_rows(P.topic_offset_ranges(spark, odd), duck_odd, P.TOPIC_OFFSET_RANGES_SQL)


def test_envelope_decisions_and_messages_agree(spark, sf001):
    from ledgerlens.functions import avro
    from ledgerlens.schemas import TXN_RECORD

    decided = P.decide_envelope_txns(spark, sf001)
    assert decided.select("doc_id", "position").distinct().count() == decided.count()
    messages = P.envelope_messages(spark, sf001).usable()
    decoded = messages.select("doc_id", "position", avro.decode(messages["value"], TXN_RECORD).alias("d"))
    back = decoded.select("doc_id", "position", "d.id", "d.agency", "d.operation_value", "d.type", "d.date", "d.account_balance")
    unwrapped = P.unwrap_txn_envelopes(spark, sf001).where("agency IS NOT NULL AND date IS NOT NULL")
    assert rows_of_spark(back) == rows_of_spark(unwrapped)


# Made-up envelope documents for the test, covering JSON shapes the files may hold.
CRAFTED = [
    '{"customers": [{"id": 1, "agency": "0001", "operation_value": 2, "type": 0, "date": "d", "account_balance": 1.5}]}',
    '{"customers": [{"id": true, "agency": "a", "type": 1}, {"id": 1.0, "agency": "a"}, {"id": 2147483648}, {"id": -2147483648}]}',
    '{"customers": [{"id": 5, "operation_value": "12.5"}, {"id": 5, "operation_value": 1e3}, {"id": 5, "type": 1e0}]}',
    '{"customers": [7, "x", null, [], {"id": 9, "extra": {"deep": [1, 2]}, "agency": "caf\\u00e9"}]}',
    '{"customers": [{"agency": 12}, {"date": null, "agency": null}, {}]}',
    '{"customers": []}',
    '{"customers": null}',
    '{"customers": {"id": 1}}',
    '[{"customers": []}]',
    '"just text"',
    '{"customers": [{"id": 1}',
    '',
    '{"other": [{"id": 1}]}',
    '{"customers": [{"id": -0, "operation_value": -0.0, "account_balance": 123456789012345678901234567890}]}',
]


def test_crafted_envelopes_match_python_json(spark, duckdb_crafted):
    from ledgerlens.sources import envelopes

    con, df = duckdb_crafted
    elements, bad = _expected_envelopes(con)
    rows = envelopes.elements(df).where("element_valid").select("doc_id", "position", "id", "agency", "operation_value", "type", "date", "account_balance")
    assert _norm([tuple(r) for r in rows.collect()]) == _norm(elements)
    docs = envelopes.parse_documents(df).where("reason IS NOT NULL").select("doc_id", "file_name", "reason")
    assert Counter(tuple(r) for r in docs.collect()) == Counter(bad)


@pytest.fixture()
def duckdb_crafted(spark):
    import duckdb

    rows = [(i, f"crafted_{i}.json", body) for i, body in enumerate(CRAFTED)]
    con = duckdb.connect()
    con.execute("CREATE TABLE txn_envelopes (doc_id BIGINT, file_name VARCHAR, body VARCHAR)")
    con.executemany("INSERT INTO txn_envelopes VALUES (?, ?, ?)", rows)
    return con, spark.createDataFrame(rows, "doc_id bigint, file_name string, body string")
