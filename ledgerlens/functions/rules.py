"""Business rules as data, and the decision text built from them.

A rule is a code, a message and a predicate over the columns of one row. A profile is
an ordered list of rules. The decision of a row joins the messages of every rule it
matches, in profile order, with ``/``; a row matching none gets ``N/A``.

Comparisons follow SQL: a comparison with null is not a match. NaN amounts are treated
as null first, so a NaN never matches (Spark would otherwise rank NaN above every number).
The whole decision is one Column expression, so it runs inside whole-stage codegen and
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decision messages, spelled exactly as the downstream systems expect them.
MSG_OVERDRAFT = "Operação indisponivel, valor do saque maior que saldo em conta"
MSG_OVERDRAFT_EN = "Unavailable Operation, withdraw value higher than account balance."
MSG_LOAN_OFFER = "Campanha de empréstimo pessoal"
MSG_DEBT_RENEGOTIATION = "Renegociação de dívidas disponivel"
NO_DECISION = "N/A"
SEPARATOR = "/"

# Premium account tier names: accented in the customer master, plain in the scored table.
PREMIUM_TIER = "Ricão"
PREMIUM_TIER_PLAIN = "Ricao"


def num(name: str) -> Column:
    """A numeric column with NaN read as null."""
    c = F.col(name)
    return F.when(~F.isnan(c), c)


@dataclass(frozen=True)
class Rule:
    """One business rule: its code (O, L or D), its message and its predicate."""

    code: str
    message: str
    predicate: Callable[[], Column]

    def matches(self) -> Column:
        """True when the row matches; null or false otherwise."""
        return self.predicate()


@dataclass(frozen=True)
class Profile:
    """An ordered set of rules; the order is the order of messages in a decision."""

    name: str
    rules: tuple[Rule, ...]

    def rule(self, code: str) -> Rule:
        return next(r for r in self.rules if r.code == code)


def overdraft(op_type: Callable[[], Column], value: str, balance: str) -> Callable[[], Column]:
    """Predicate: a withdrawal whose amount is strictly above the balance sent with it."""
    return lambda: op_type() & (num(value) > num(balance))


def message_profile(name: str, loan_score: int, debt_score: int) -> Profile:
    """The rules for transaction messages, with the score from which a loan is offered and the one up to which debts are renegotiated."""
    return Profile(
        name,
        (
            Rule("O", MSG_OVERDRAFT, overdraft(lambda: F.col("type") == 1, "operation_value", "account_balance")),
            Rule(
                "L",
                MSG_LOAN_OFFER,
                lambda: (F.col("score_credito") >= loan_score) & (F.col("tipo_conta_corrente") == F.lit(PREMIUM_TIER)),
            ),
            Rule("D", MSG_DEBT_RENEGOTIATION, lambda: (F.col("idade") >= 30) | (F.col("score_credito") <= debt_score)),
        ),
    )


STREAM = message_profile("stream", loan_score=300, debt_score=200)
# The lab's thresholds, applied to messages.
STRICT = message_profile("strict", loan_score=700, debt_score=400)

LAB = Profile(
    "lab",
    (
        Rule("O", MSG_OVERDRAFT, overdraft(lambda: F.col("tipo_op") == F.lit("Saque"), "trans_value", "saldo_cli")),
        Rule(
            "L",
            MSG_LOAN_OFFER,
            lambda: (F.col("score_credito") >= 700) & (F.col("tipo_conta_corrente") == F.lit(PREMIUM_TIER)),
        ),
        Rule("D", MSG_DEBT_RENEGOTIATION, lambda: (F.col("idade") >= 30) | (F.col("score_credito") <= 400)),
    ),
)

TABLE = Profile(
    "table",
    (
        Rule("O", MSG_OVERDRAFT_EN, overdraft(lambda: F.col("type") == 1, "operation_value", "account_balance")),
        Rule(
            "L",
            MSG_LOAN_OFFER,
            lambda: (F.col("score") >= 30) & (F.col("account_type") == F.lit(PREMIUM_TIER_PLAIN)),
        ),
        Rule("D", MSG_DEBT_RENEGOTIATION, lambda: (F.col("age") >= 30) | (F.col("score") <= 10)),
    ),
)

PROFILES = {p.name: p for p in (STREAM, STRICT, LAB, TABLE)}


def decision(profile: Profile, sep: str = SEPARATOR, default: str = NO_DECISION) -> Column:
    """The decision text of one row: matched messages in rule order, or the default."""
    parts = [F.when(r.matches(), F.lit(r.message)) for r in profile.rules]
    return F.coalesce(F.nullif(F.concat_ws(sep, *parts), F.lit("")), F.lit(default))


def hits(profile: Profile) -> Column:
    """An array of (rule_no, message) structs, one per matched rule, in rule order."""
    candidates = [
        F.when(r.matches(), F.struct(F.lit(i).alias("rule_no"), F.lit(r.message).alias("message")))
        for i, r in enumerate(profile.rules, start=1)
    ]
    return F.array_compact(F.array(*candidates))


def flag(rule: Rule) -> Column:
    """1 when the row matches the rule, else 0."""
    return F.when(rule.matches(), F.lit(1)).otherwise(F.lit(0))


def repeated_messages(counts: Sequence[tuple[str, Column]], sep: str = SEPARATOR) -> Column:
    """Text of ``count`` copies of each message, in the given order, joined with ``sep``.

    Built with ``repeat`` from per-message counts, so a customer's text never needs its
    individual hits gathered into one list. Null when every count is zero.
    """
    body = F.concat(*[F.repeat(F.lit(msg + sep), cnt.cast("int")) for msg, cnt in counts])
    return F.when(F.length(body) > 0, body.substr(F.lit(1), F.length(body) - len(sep)))
