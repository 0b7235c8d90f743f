"""Table schemas and the two Avro record layouts.

The Avro layouts are lists of (field name, Avro type) in record order. ``"int?"`` and
``"double?"`` stand for the unions ``["int","null"]`` and ``["double","null"]``: the
value is branch 0 and null is branch 1. Plain ``"string"`` is not nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

BANK_TXNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("agency", T.StringType()),
        T.StructField("operation_value", T.DoubleType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("account_balance", T.DoubleType()),
    ]
)
TXN_COLUMNS = [f.name for f in BANK_TXNS.fields]

ACCOUNT_HOLDERS = T.StructType(
    [
        T.StructField("cod_cli", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("gerente_conta", T.StringType()),
        T.StructField("conta_corrente", T.StringType()),
        T.StructField("tipo_conta_corrente", T.StringType()),
        T.StructField("score_credito", T.IntegerType()),
    ]
)
HOLDER_COLUMNS = [f.name for f in ACCOUNT_HOLDERS.fields]

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LAB_TXN_RAW = T.StructType(
    [
        T.StructField("cod_cli", T.LongType()),
        T.StructField("ag_cli", T.LongType()),
        T.StructField("trans_value", T.DoubleType()),
        T.StructField("tipo_op", T.StringType()),
        T.StructField("data_op", T.StringType()),
        T.StructField("saldo_cli", T.StringType()),
    ]
)

SCORED_TXNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("operation_value", T.DoubleType()),
        T.StructField("account_balance", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("nome", T.StringType()),
        T.StructField("postagem", T.StringType()),
        T.StructField("data", T.IntegerType()),
    ]
)
POSTS_WITH_SOURCE = T.StructType(POSTS.fields + [T.StructField("src_file", T.StringType())])

# Transaction message as published on the transactions topic.
TXN_RECORD = [
    ("id", "int?"),
    ("agency", "string"),
    ("operation_value", "double?"),
    ("type", "int?"),
    ("date", "string"),
    ("account_balance", "double?"),
]

# Decided transaction as published on the decisions topic.
DECISION_RECORD = TXN_RECORD + [
    ("cod_cli", "int?"),
    ("nome", "string"),
    ("idade", "int?"),
    ("gerente_conta", "string"),
    ("conta_corrente", "string"),
    ("tipo_conta_corrente", "string"),
    ("score_credito", "int?"),
    ("decision", "string"),
]
