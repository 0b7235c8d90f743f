"""Record checks and typing with quarantine.

A check is a (code, failed) pair; a row's ``problems`` lists the codes of every failed
check in order. Rows that pass every check are not reported. Checks are Column
expressions, evaluated in the scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_valid_datetime, parse_datetime_ntz
from ledgerlens.functions.text import SPACED_DECIMAL, parse_double

# Account tiers of the customer master, in composed Unicode form.
KNOWN_TIERS = ("Povão", "Ricão", "Chefão")
ACCOUNT_NUMBER = r"^[0-9]{5}-[0-9]\z"
# Text made only of white space (Unicode-aware), or empty.
BLANK = r"(?U)^\s*$"


def problems(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the codes whose check failed, in order; a null check counts as passed."""
    return F.array_compact(F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(code)) for code, failed in checks]))


def flag_problems(df: DataFrame, checks: Sequence[tuple[str, Column]], keep: list[str]) -> DataFrame:
    """Rows failing at least one check: the ``keep`` columns and ``problems``."""
    return df.select(*keep, problems(checks).alias("problems")).where(F.size("problems") > 0)


def blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(BLANK)


def txn_checks() -> list[tuple[str, Column]]:
    """Checks of a transaction message, in reporting order."""
    value, balance = F.col("operation_value"), F.col("account_balance")
    return [
        ("id_null", F.col("id").isNull()),
        ("type_invalid", F.col("type").isNull() | ~F.col("type").isin(0, 1)),
        ("value_missing", value.isNull() | F.isnan(value)),
        ("balance_missing", balance.isNull() | F.isnan(balance)),
        ("date_invalid", ~is_valid_datetime(F.col("date"))),
    ]


def holder_checks() -> list[tuple[str, Column]]:
    """Checks of a customer record, in reporting order."""
    age, score, tier = F.col("idade"), F.col("score_credito"), F.col("tipo_conta_corrente")
    return [
        ("age_missing", age.isNull()),
        ("age_out_of_range", (age < 18) | (age > 120)),
        ("score_missing", score.isNull()),
        ("score_out_of_range", (score < 0) | (score > 1000)),
        ("tier_unknown", tier.isNull() | ~tier.isin(*KNOWN_TIERS)),
        ("account_malformed", F.col("conta_corrente").isNull() | ~F.col("conta_corrente").rlike(ACCOUNT_NUMBER)),
    ]


def post_checks() -> list[tuple[str, Column]]:
    """Checks of a post, in reporting order."""
    return [
        ("author_missing", blank(F.col("nome"))),
        ("text_missing", blank(F.col("postagem"))),
        ("date_missing", F.col("data").isNull()),
        ("date_invalid", F.col("data") <= 0),
    ]


def lab_checks() -> list[tuple[str, Column]]:
    """Typing checks of a notebook-form transaction, in reporting order."""
    data_op, saldo = F.col("data_op"), F.col("saldo_cli")
    return [
        ("data_op_invalid", data_op.isNotNull() & ~is_valid_datetime(data_op)),
        ("saldo_cli_invalid", saldo.isNotNull() & ~saldo.rlike(SPACED_DECIMAL)),
    ]


LAB_RAW_COLUMNS = ["cod_cli", "ag_cli", "trans_value", "tipo_op", "data_op", "saldo_cli"]


def coerce_lab(raw: DataFrame) -> DataFrame:
    """Notebook-form transactions typed: data_op as a zone-less timestamp, saldo_cli as a
    double. Only rows whose texts are valid (or null) are kept."""
    ok = F.lit(True)
    for _code, failed in lab_checks():
        ok = ok & ~F.coalesce(failed, F.lit(False))
    return raw.where(ok).select(
        "cod_cli",
        "ag_cli",
        "trans_value",
        "tipo_op",
        parse_datetime_ntz(F.col("data_op")).alias("data_op"),
        parse_double(F.col("saldo_cli"), SPACED_DECIMAL).alias("saldo_cli"),
    )


def quarantine_lab(raw: DataFrame) -> DataFrame:
    """Notebook-form transactions that cannot be typed, unchanged, with their problems."""
    return flag_problems(raw, lab_checks(), LAB_RAW_COLUMNS)
