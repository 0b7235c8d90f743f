"""Decisions over transactions joined to customers.

Per message, the decision is a Column expression (no shuffle). Customer-level results
(combined texts, counts per decision) pre-aggregate the messages by customer before
the join: the number of messages and of overdrafts per customer is all the combined
text needs, so a customer with millions of messages is reduced inside each task and
never gathered as a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.rules import (
    NO_DECISION,
    SEPARATOR,
    STREAM,
    Profile,
    decision,
    flag,
    hits,
    repeated_messages,
)
from ledgerlens.operators.joins import busiest_customers, enrich, fits_broadcast
from ledgerlens.schemas import HOLDER_COLUMNS, TXN_COLUMNS

# Rules of the stream profile that read the message; the others read the customer only.
MESSAGE_RULES = ("O",)


def decide(df: DataFrame, profile: Profile = STREAM) -> DataFrame:
    """Adds ``decision``: the matched messages of the row in rule order, or N/A."""
    return df.withColumn("decision", decision(profile))


def decide_txns(
    txns: DataFrame,
    holders: DataFrame,
    profile: Profile = STREAM,
    txn_columns: list[str] | None = None,
) -> DataFrame:
    """Messages with a known customer: the message columns (default the six of the
    record), seven customer columns and the per-message decision."""
    return decide(enrich(txns, holders, txn_columns), profile)


def decide_distinct(txns: DataFrame, holders: DataFrame, profile: Profile = STREAM) -> DataFrame:
    """As :func:`decide_txns`, with equal messages of ``txns`` decided once.

    Customers too many to broadcast need the messages shuffled by customer. Copies meet
    there too, so the messages are shuffled once for both. The busiest customers' messages
    could fill a task, so they are spread by their whole content, and joined to those
    customers only, who are always few enough to broadcast.
    """
    if fits_broadcast(holders):
        return decide_txns(txns.distinct(), holders, profile)
    busiest = F.broadcast(busiest_customers(txns))
    spread = txns.join(busiest, "id", "left_semi").distinct()
    their_holders = F.broadcast(holders.join(busiest, holders["cod_cli"] == busiest["id"], "left_semi"))
    others = _distinct_by_customer(txns.join(busiest, "id", "left_anti"))
    return decide_txns(spread, their_holders, profile).union(decide_txns(others, holders, profile))


def _distinct_by_customer(txns: DataFrame) -> DataFrame:
    """Distinct messages, partitioned and sorted by customer, as a join to the customers needs them."""
    copy = F.row_number().over(Window.partitionBy(*TXN_COLUMNS).orderBy("id"))
    kept = txns.repartition("id").withColumn("copy", copy).where("copy = 1")
    # Zero and negative zero are equal, so either may have been kept.
    amounts = {c: F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) for c in ("operation_value", "account_balance")}
    return kept.select(*TXN_COLUMNS).withColumns(amounts)


def rule_hits(df: DataFrame, profile: Profile, keep: list[str]) -> DataFrame:
    """One row per row and matched rule: the ``keep`` columns, rule_no and message."""
    return df.select(*keep, F.inline(hits(profile))).withColumn("rule_no", F.col("rule_no").cast("int"))


def decision_from_flags(parts: list[tuple[str, Column]], sep: str = SEPARATOR, default: str = NO_DECISION) -> Column:
    """Decision text from (message, matched) pairs already evaluated."""
    texts = [F.when(m, F.lit(msg)) for msg, m in parts]
    return F.coalesce(F.nullif(F.concat_ws(sep, *texts), F.lit("")), F.lit(default))


def _message_groups(txns: DataFrame, profile: Profile) -> DataFrame:
    """Messages grouped by (id, overdraft flag) with their count ``n``."""
    o = profile.rule("O")
    return (
        txns.where(F.col("id").isNotNull())
        .groupBy("id", flag(o).alias("o_hit"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def decided_groups(txns: DataFrame, holders: DataFrame, profile: Profile = STREAM) -> DataFrame:
    """Joined messages reduced to (customer, overdraft flag) groups with count ``n`` and
    the decision every message of the group carries. Equivalent, group for group, to
    the per-message decisions; built for counts over very many messages."""
    groups = _message_groups(txns, profile)
    joined = groups.join(holders, groups["id"] == F.col("cod_cli"), "inner")
    return joined.select(*HOLDER_COLUMNS, "n", _group_decision(profile).alias("decision"))


def _group_decision(profile: Profile) -> Column:
    """The decision of a message group joined to its customer."""
    parts = [(profile.rule("O").message, F.col("o_hit") == 1)]
    parts += [(r.message, r.matches()) for r in profile.rules if r.code not in MESSAGE_RULES]
    return decision_from_flags(parts)


def decision_changes(txns: DataFrame, holders: DataFrame, before: Profile, after: Profile) -> DataFrame:
    """Messages and distinct customers per pair of decisions under two profiles.

    The profiles must share their overdraft rule. Messages are reduced to two groups per
    customer before the join, so counting customers exactly is cheap.
    """
    groups = _message_groups(txns, before)
    joined = groups.join(holders, groups["id"] == F.col("cod_cli"), "inner")
    pair = [_group_decision(before).alias("decision_before"), _group_decision(after).alias("decision_after")]
    return joined.groupBy(*pair).agg(F.sum("n").cast("bigint").alias("messages"), F.count_distinct("cod_cli").alias("customers"))


def decision_counts(txns: DataFrame, holders: DataFrame, profile: Profile = STREAM, by: list[str] | None = None) -> DataFrame:
    """Number of decided messages per decision text (and per ``by`` columns)."""
    keys = (by or []) + ["decision"]
    return decided_groups(txns, holders, profile).groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


def approx_customers_by_decision(txns: DataFrame, holders: DataFrame, profile: Profile = STREAM, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per decision text.

    HyperLogLog sketches (lg_k 14: about 0.8% standard error) merge across tasks; below a
    few hundred customers the sketch keeps exact coupons, so small counts are exact.
    """
    groups = decided_groups(txns, holders, profile)
    return groups.groupBy("decision").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("cod_cli"), lg_k)).cast("bigint").alias("customers")
    )


def customer_hit_counts(
    txns: DataFrame, holders: DataFrame, profile: Profile = STREAM, keep: list[str] | None = None
) -> DataFrame:
    """Per joined customer: the ``keep`` customer columns (default cod_cli) and the number
    of hits of each rule (k_O, k_L, k_D)."""
    per_customer = (
        txns.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(flag(profile.rule("O"))).alias("k_O"))
    )
    joined = per_customer.join(holders, per_customer["id"] == F.col("cod_cli"), "inner")
    counts = [F.col("k_O").cast("bigint").alias("k_O")]
    counts += [
        F.when(r.matches(), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias(f"k_{r.code}")
        for r in profile.rules
        if r.code not in MESSAGE_RULES
    ]
    return joined.select(*(keep or ["cod_cli"]), *counts)


def customer_text(profile: Profile = STREAM) -> Column:
    """Combined text from k_<code> counts: all O messages, then all L, then all D."""
    return repeated_messages([(r.message, F.col(f"k_{r.code}")) for r in profile.rules])


def concat_customer_decisions(txns: DataFrame, holders: DataFrame, profile: Profile = STREAM) -> DataFrame:
    """One row per customer with at least one hit: the messages of all hits over all the
    customer's messages, in rule order, repeats kept, joined with '/'."""
    counts = customer_hit_counts(txns, holders, profile)
    return counts.select("cod_cli", customer_text(profile).alias("decision")).where(F.col("decision").isNotNull())


def attach_customer_decisions(txns: DataFrame, holders: DataFrame, profile: Profile = STREAM) -> DataFrame:
    """Each joined message with its customer's combined text (N/A without hits),
    attached by customer code.

    The dimension joined to the messages is the customers extended with their hit
    counts (fixed width, one row per customer); the text is built after the join, so
    nothing of unbounded size is broadcast.
    """
    extended = customer_hit_counts(txns, holders, profile, keep=HOLDER_COLUMNS)
    joined = txns.join(extended, txns["id"] == F.col("cod_cli"), "inner")
    text = F.coalesce(customer_text(profile), F.lit(NO_DECISION))
    return joined.select(*TXN_COLUMNS, *HOLDER_COLUMNS, text.alias("decision"))
