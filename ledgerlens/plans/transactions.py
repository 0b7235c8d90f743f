"""Transaction decisioning jobs over the ``bank_txns`` and ``account_holders`` tables.

Every job takes (spark, tables_dir) and returns a DataFrame; nothing is collected.
The SQL constants state, in DuckDB SQL over the same tables, what the jobs return;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import avro
from ledgerlens.functions.dates import parse_datetime_ntz
from ledgerlens.functions.rules import MSG_DEBT_RENEGOTIATION, MSG_LOAN_OFFER, MSG_OVERDRAFT, STREAM, STRICT
from ledgerlens.operators import decisions, joins, quality
from ledgerlens.schemas import DECISION_RECORD, TXN_COLUMNS, TXN_RECORD
from ledgerlens.session import work_dir
from ledgerlens.sinks import outcomes
from ledgerlens.sinks.tables import VersionedParquetTable
from ledgerlens.sources.tables import read_table

# Why messages are set aside.
UNUSABLE, NOT_ENCODABLE = "unusable", "not_encodable"


def txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction messages table (``bank_txns``)."""
    return read_table(spark, tables_dir, "bank_txns")


def holders(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """The customer master table (``account_holders``), or ``customers`` as it is now: the
    table that :func:`~ledgerlens.plans.holders.apply_holder_changes` replaces."""
    return read_table(spark, tables_dir, "account_holders") if customers is None else customers.read(spark)


def decide_txns_batch(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Every message with a known customer, its customer and its stream-profile decision."""
    return decisions.decide_txns(txns(spark, tables_dir), holders(spark, tables_dir, customers), STREAM)


def enrich_txns(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Messages with a known customer and that customer's seven columns, values unchanged; unknown or null ids are dropped."""
    return joins.enrich(txns(spark, tables_dir), holders(spark, tables_dir, customers))


def union_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message and matched rule."""
    enriched = joins.enrich(txns(spark, tables_dir), holders(spark, tables_dir))
    return decisions.rule_hits(enriched, STREAM, [*TXN_COLUMNS, "cod_cli"])


def concat_customer_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer with at least one rule hit: every hit's message over all its messages, O's then L's then D's, joined with '/'."""
    return decisions.concat_customer_decisions(txns(spark, tables_dir), holders(spark, tables_dir), STREAM)


def attach_customer_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined message with its customer's combined text (or N/A), attached by customer code."""
    return decisions.attach_customer_decisions(txns(spark, tables_dir), holders(spark, tables_dir), STREAM)


def lookup_holders_for_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers that at least one message refers to, each once."""
    return joins.lookup_holders(txns(spark, tables_dir), holders(spark, tables_dir))


def unmatched_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the customer join drops, with the reason (null_id or unknown_customer)."""
    return joins.unmatched(txns(spark, tables_dir), holders(spark, tables_dir))


def dedupe_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message (all six columns; NaN equals NaN, nulls equal).
    The shuffle hashes all six columns, so a hot customer spreads over many tasks."""
    return txns(spark, tables_dir).select(*TXN_COLUMNS).distinct()


def branch_daily_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Deposits, withdrawals and overdraft attempts per branch and day, redelivered messages
    counted once. Copies are removed once, into ``folder``, by default under the session's
    checkpoint folder. Messages without a known type, an amount or a real time are kept there as unusable."""
    distinct = dedupe_txns(spark, tables_dir).withColumn("day", parse_datetime_ntz(F.col("date")).cast("date"))
    value = F.col("operation_value")
    usable = F.coalesce(F.col("type").isin(0, 1) & value.isNotNull() & ~F.isnan(value) & F.col("day").isNotNull(), F.lit(False))
    stored = outcomes.store(distinct, F.when(~usable, F.lit(UNUSABLE)), folder or work_dir(spark, "distinct-messages"))
    deposit, withdrawal = F.col("type") == 0, F.col("type") == 1
    return stored.usable().groupBy("agency", "day").agg(
        F.count_if(deposit).alias("deposits"),
        F.sum(F.when(deposit, value).otherwise(0.0)).alias("deposit_total"),
        F.count_if(withdrawal).alias("withdrawals"),
        F.sum(F.when(withdrawal, value).otherwise(0.0)).alias("withdrawal_total"),
        F.count_if(withdrawal & (value > F.col("account_balance"))).alias("overdrafts"),
    )


def decide_distinct_txns(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Distinct messages decided once each; copies collapse before the join."""
    return decisions.decide_distinct(txns(spark, tables_dir).select(*TXN_COLUMNS), holders(spark, tables_dir, customers), STREAM)


def overdraft_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals above the balance sent with them; no customer join."""
    rule = STREAM.rule("O")
    return txns(spark, tables_dir).where(rule.matches()).select(*TXN_COLUMNS, F.lit(rule.message).alias("message"))


def loan_offer_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers eligible for the personal-loan campaign: score 300 or more and tier exactly 'Ricão'."""
    rule = STREAM.rule("L")
    h = holders(spark, tables_dir)
    return h.where(rule.matches()).select("cod_cli", "nome", "tipo_conta_corrente", "score_credito", F.lit(rule.message).alias("message"))


def debt_renegotiation_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers eligible for debt renegotiation: age 30 or more, or score 200 or less."""
    rule = STREAM.rule("D")
    h = holders(spark, tables_dir)
    return h.where(rule.matches()).select("cod_cli", "nome", "idade", "score_credito", F.lit(rule.message).alias("message"))


def decision_counts(spark: SparkSession, tables_dir: str, customers: VersionedParquetTable | None = None) -> DataFrame:
    """Decided messages per decision text."""
    return decisions.decision_counts(txns(spark, tables_dir), holders(spark, tables_dir, customers), STREAM)


def decision_counts_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided messages per tier text (as stored) and decision text."""
    counts = decisions.decision_counts(txns(spark, tables_dir), holders(spark, tables_dir), STREAM, by=["tipo_conta_corrente"])
    return counts.select("tipo_conta_corrente", "decision", "n")


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and customers per pair of today's decision and the one under the stricter thresholds, unchanged decisions included."""
    return decisions.decision_changes(txns(spark, tables_dir), holders(spark, tables_dir), STREAM, STRICT)


def approx_distinct_customers_by_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per decision text (within 1% typically, exact for small counts)."""
    return decisions.approx_customers_by_decision(txns(spark, tables_dir), holders(spark, tables_dir), STREAM)


def validate_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that break the record's rules (id, type, amounts, time), with every problem found."""
    return quality.flag_problems(txns(spark, tables_dir), quality.txn_checks(), TXN_COLUMNS)


def validate_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose fields would mislead the rules (age, score, tier, account number), with every problem found."""
    return quality.flag_problems(holders(spark, tables_dir), quality.holder_checks(), ["cod_cli"])


def encode_txns_avro(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One bare Avro datum per message whose id fits 32 bits.

    Each message is encoded once, into ``folder``, by default under the session's checkpoint
    folder. Messages that don't fit the record are kept there as ``message``."""
    refused = F.when(~avro.encodable(TXN_RECORD), F.struct(*TXN_COLUMNS))
    rows = avro.with_encoded(txns(spark, tables_dir).withColumn("message", refused), TXN_RECORD, keep=["message"])
    outcome = F.when(F.col("message").isNotNull(), F.lit(NOT_ENCODABLE))
    return outcomes.store(rows, outcome, folder or work_dir(spark, "encoded-messages")).usable().select("value")


def txns_not_encodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages set aside by :func:`encode_txns_avro` (id outside 32 bits)."""
    return txns(spark, tables_dir).where(~avro.encodable(TXN_RECORD))


def encode_decisions_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bare Avro datum of the 14-field decision record per decided message."""
    decided = decisions.decide_txns(txns(spark, tables_dir), holders(spark, tables_dir), STREAM)
    return avro.with_encoded(decided.where(avro.encodable(DECISION_RECORD)), DECISION_RECORD)


def customer_rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer with at least one hit: how many of its messages match each rule.

    The fixed-width form of the combined decision texts (same hits, counted instead of
    spelled out), which stays small however many messages a customer sends.
    """
    counts = decisions.customer_hit_counts(txns(spark, tables_dir), holders(spark, tables_dir), STREAM)
    named = counts.select(
        "cod_cli",
        F.col("k_O").alias("overdraft_hits"),
        F.col("k_L").alias("loan_offer_hits"),
        F.col("k_D").alias("debt_renegotiation_hits"),
    )
    return named.where((F.col("overdraft_hits") + F.col("loan_offer_hits") + F.col("debt_renegotiation_hits")) > 0)


# ------------------------------------------------------------------ reference SQL

_NUM = "(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
_O = f"(t.type = 1 AND {_NUM.format(c='t.operation_value')} > {_NUM.format(c='t.account_balance')})"
_L = "(h.score_credito >= 300 AND h.tipo_conta_corrente = 'Ricão')"
_D = "(h.idade >= 30 OR h.score_credito <= 200)"
_L_STRICT = "(h.score_credito >= 700 AND h.tipo_conta_corrente = 'Ricão')"
_D_STRICT = "(h.idade >= 30 OR h.score_credito <= 400)"
_TXN = "t.id, t.agency, t.operation_value, t.type, t.date, t.account_balance"
_HOLDER = "h.cod_cli, h.nome, h.idade, h.gerente_conta, h.conta_corrente, h.tipo_conta_corrente, h.score_credito"
_DECISION = (
    f"COALESCE(NULLIF(concat_ws('/', CASE WHEN {_O} THEN '{MSG_OVERDRAFT}' END, "
    f"CASE WHEN {_L} THEN '{MSG_LOAN_OFFER}' END, CASE WHEN {_D} THEN '{MSG_DEBT_RENEGOTIATION}' END), ''), 'N/A')"
)

DECIDED_TXNS_SQL = f"""
SELECT {_TXN}, {_HOLDER}, {_DECISION} AS decision
FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli
"""

ENRICHED_TXNS_SQL = f"SELECT {_TXN}, {_HOLDER} FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli"

RULE_HITS_SQL = f"""
SELECT {_TXN}, h.cod_cli, 1 AS rule_no, '{MSG_OVERDRAFT}' AS message
FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli WHERE {_O}
UNION ALL
SELECT {_TXN}, h.cod_cli, 2, '{MSG_LOAN_OFFER}' FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli WHERE {_L}
UNION ALL
SELECT {_TXN}, h.cod_cli, 3, '{MSG_DEBT_RENEGOTIATION}' FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli WHERE {_D}
"""

CUSTOMER_DECISION_TEXT_SQL = f"""
WITH hits AS ({RULE_HITS_SQL})
SELECT cod_cli, string_agg(message, '/' ORDER BY rule_no) AS decision FROM hits GROUP BY cod_cli
"""

ATTACHED_CUSTOMER_DECISIONS_SQL = f"""
WITH texts AS ({CUSTOMER_DECISION_TEXT_SQL})
SELECT {_TXN}, {_HOLDER}, COALESCE(x.decision, 'N/A') AS decision
FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli LEFT JOIN texts x ON x.cod_cli = h.cod_cli
"""

LOOKUP_HOLDERS_SQL = "SELECT * FROM account_holders WHERE cod_cli IN (SELECT id FROM bank_txns WHERE id IS NOT NULL)"

UNMATCHED_TXNS_SQL = f"""
SELECT {_TXN}, CASE WHEN t.id IS NULL THEN 'null_id' ELSE 'unknown_customer' END AS reason
FROM bank_txns t WHERE t.id IS NULL OR t.id NOT IN (SELECT cod_cli FROM account_holders)
"""

DISTINCT_TXNS_SQL = "SELECT DISTINCT id, agency, operation_value, type, date, account_balance FROM bank_txns"

DECIDED_DISTINCT_TXNS_SQL = f"""
SELECT {_TXN}, {_HOLDER}, {_DECISION} AS decision
FROM (SELECT DISTINCT * FROM bank_txns) t JOIN account_holders h ON t.id = h.cod_cli
"""

OVERDRAFT_HITS_SQL = f"SELECT {_TXN}, '{MSG_OVERDRAFT}' AS message FROM bank_txns t WHERE {_O}"

LOAN_OFFER_CUSTOMERS_SQL = f"""
SELECT h.cod_cli, h.nome, h.tipo_conta_corrente, h.score_credito, '{MSG_LOAN_OFFER}' AS message
FROM account_holders h WHERE {_L}
"""

DEBT_RENEGOTIATION_CUSTOMERS_SQL = f"""
SELECT h.cod_cli, h.nome, h.idade, h.score_credito, '{MSG_DEBT_RENEGOTIATION}' AS message
FROM account_holders h WHERE {_D}
"""

DECISION_COUNTS_SQL = f"SELECT decision, COUNT(*) AS n FROM ({DECIDED_TXNS_SQL}) GROUP BY decision"

RULE_CHANGE_IMPACT_SQL = f"""
SELECT {_DECISION} AS decision_before, {_DECISION.replace(_L, _L_STRICT).replace(_D, _D_STRICT)} AS decision_after,
       COUNT(*) AS messages, COUNT(DISTINCT h.cod_cli) AS customers
FROM bank_txns t JOIN account_holders h ON t.id = h.cod_cli GROUP BY ALL
"""

DECISION_COUNTS_BY_TIER_SQL = (
    f"SELECT tipo_conta_corrente, decision, COUNT(*) AS n FROM ({DECIDED_TXNS_SQL}) GROUP BY tipo_conta_corrente, decision"
)

CUSTOMER_RULE_HIT_COUNTS_SQL = f"""
SELECT cod_cli,
       COUNT(*) FILTER (WHERE rule_no = 1) AS overdraft_hits,
       COUNT(*) FILTER (WHERE rule_no = 2) AS loan_offer_hits,
       COUNT(*) FILTER (WHERE rule_no = 3) AS debt_renegotiation_hits
FROM ({RULE_HITS_SQL}) GROUP BY cod_cli
"""

DISTINCT_CUSTOMERS_BY_DECISION_SQL = f"SELECT decision, COUNT(DISTINCT cod_cli) AS customers FROM ({DECIDED_TXNS_SQL}) GROUP BY decision"

_VALID_DATE = (
    "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

TXN_PROBLEMS_SQL = f"""
SELECT * FROM (
  SELECT id, agency, operation_value, type, date, account_balance,
    list_filter([
      CASE WHEN id IS NULL THEN 'id_null' END,
      CASE WHEN type IS NULL OR type NOT IN (0, 1) THEN 'type_invalid' END,
      CASE WHEN operation_value IS NULL OR isnan(operation_value) THEN 'value_missing' END,
      CASE WHEN account_balance IS NULL OR isnan(account_balance) THEN 'balance_missing' END,
      CASE WHEN NOT coalesce({_VALID_DATE}, false) THEN 'date_invalid' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM bank_txns) WHERE len(problems) > 0
"""

HOLDER_PROBLEMS_SQL = """
SELECT * FROM (
  SELECT cod_cli,
    list_filter([
      CASE WHEN idade IS NULL THEN 'age_missing' END,
      CASE WHEN idade < 18 OR idade > 120 THEN 'age_out_of_range' END,
      CASE WHEN score_credito IS NULL THEN 'score_missing' END,
      CASE WHEN score_credito < 0 OR score_credito > 1000 THEN 'score_out_of_range' END,
      CASE WHEN tipo_conta_corrente IS NULL OR tipo_conta_corrente NOT IN ('Povão', 'Ricão', 'Chefão') THEN 'tier_unknown' END,
      CASE WHEN conta_corrente IS NULL OR NOT regexp_full_match(conta_corrente, '[0-9]{5}-[0-9]') THEN 'account_malformed' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM account_holders) WHERE len(problems) > 0
"""

BRANCH_DAILY_REPORT_SQL = f"""
SELECT agency, CAST(day AS DATE) AS day,
       COUNT(*) FILTER (type = 0) AS deposits, COALESCE(SUM(operation_value) FILTER (type = 0), 0) AS deposit_total,
       COUNT(*) FILTER (type = 1) AS withdrawals, COALESCE(SUM(operation_value) FILTER (type = 1), 0) AS withdrawal_total,
       COUNT(*) FILTER (type = 1 AND operation_value > account_balance) AS overdrafts
FROM (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN TRY_CAST(date AS TIMESTAMP) END AS day
    FROM ({DISTINCT_TXNS_SQL})
)
WHERE type IN (0, 1) AND operation_value IS NOT NULL AND NOT isnan(operation_value) AND day IS NOT NULL
GROUP BY ALL
"""
