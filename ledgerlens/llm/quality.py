"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements and one
long whose bit ``i`` says that rule ``i`` failed. A policy is a versioned choice of rules,
applied later with one bitwise AND, so comparing policies or asking what a rule costs
never reads the texts again.

Null and empty texts measure zero everywhere and fail ``few_words``. Rows are judged one
by one, so repeated rows each get the same result and an empty table gives an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import free_name

BREAK = r"[\x20\x09-\x0D]+"
NOT_BREAK = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 8

#: Rule names in bit order, each with the SQL condition under which a document fails it.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capital_runs > n_words",
    "long_words": "word_chars > 30 * n_words",
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_runs"]


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules that a document must all pass."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, tuple(RULES))


def _window_hashes(docs: DataFrame, words: str, hashes: str) -> DataFrame:
    """``docs`` with a column ``hashes``: a hash of each run of eight words, by doubling the run length three times.

    Each doubling is a projection of its own, so no array is computed twice. A run of eight
    can only repeat where a run of four does; where none does, the result is null.
    """
    docs = docs.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    step = 1
    while step < WINDOW:
        left = F.greatest(F.size(hashes) - step, F.lit(0))
        doubled = F.zip_with(F.slice(hashes, 1, left), F.slice(hashes, 1 + step, left), lambda a, b: F.xxhash64(a, b))
        if 2 * step == WINDOW:
            doubled = F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), doubled)
        docs = docs.withColumn(hashes, doubled)
        step *= 2
    return docs


def _covered(ordered: Column) -> Column:
    """How many words lie in a window that occurs twice; ``ordered`` holds (hash, position), sorted."""
    after = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
    marked = F.zip_with(after, F.concat(F.array(F.lit(False)), after), lambda a, b: a | b)
    starts = F.zip_with(ordered, marked, lambda row, repeated: F.when(repeated, row["at"]))
    starts = F.sort_array(F.array_compact(starts))
    lengths = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def add_ledger(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of the measurements and ``failed`` bits; and that column's name."""
    name = free_name(docs, "ledger")
    kept = [docs[c] for c in docs.columns]
    whole = F.coalesce(docs[text], F.lit(""))
    words, windows, ordered = (f"{name}_{part}" for part in ("words", "windows", "ordered"))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(NOT_BREAK))
    out = docs.select(
        *kept,
        F.array_remove(F.split(whole, BREAK), "").alias(words),
        F.struct(
            F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            F.regexp_count(whole, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capital_runs"),
            lines.alias("lines"),
        ).alias(name),
    )
    size = F.size(words)
    out = _window_hashes(out, words, windows)
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    out = out.withColumn(ordered, F.when(repeats, F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    measures = {
        "n_words": size,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col(f"{name}.n_symbols"),
        "n_lines": F.size(f"{name}.lines"),
        "n_dup_lines": F.size(f"{name}.lines") - F.size(F.array_distinct(f"{name}.lines")),
        "n_repeat_words": F.coalesce(_covered(F.col(ordered)), F.lit(0)),
        "n_capital_runs": F.col(f"{name}.n_capital_runs"),
    }
    out = out.withColumn(name, F.struct(*(value.cast("long").alias(m) for m, value in measures.items())))
    scoped = {rule: _scoped(condition, name) for rule, condition in RULES.items()}
    bits = sum((F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(scoped.values())), F.lit(0))
    # The row id, which is never negative, keeps a later filter above this projection. The
    # optimizer would otherwise copy the measures into the filter, once for each use.
    bits = F.when(F.monotonically_increasing_id() >= 0, bits)
    out = out.withColumn(name, F.col(name).withField("failed", bits.cast("long")))
    return out.drop(words, windows, ordered), name


def _scoped(condition: str, struct: str) -> str:
    """A rule's condition with its measures read from the ledger column."""
    return " ".join(f"`{struct}`.{word}" if word in MEASURES else word for word in condition.split())


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits passes every rule of ``policy``."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def keep_good(docs: DataFrame, policy: Policy = PROSE, text: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with the columns they came with."""
    out, name = add_ledger(docs, text)
    return out.filter(passes(F.col(f"{name}.failed"), policy)).drop(name)


def ablations(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """For each policy and rule: documents failing the rule, and those that only this rule rejects.

    ``ledger`` has a ``failed`` column. It is first counted by bit pattern, so at most
    ``2 ** len(RULES)`` rows are compared with the masks.
    """
    spark = ledger.sparkSession
    choices = [(p.name, p.version, rule, p.mask, 1 << list(RULES).index(rule)) for p in policies for rule in p.rules]
    asked = spark.createDataFrame(choices, "policy string, version int, rule string, mask long, bit long")
    patterns = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    seen = F.col("failed").bitwiseAND(F.col("mask"))
    return (
        patterns.join(F.broadcast(asked), seen.bitwiseAND(F.col("bit")) != 0, "right")
        .groupBy("policy", "version", "rule")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(seen == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
        )
    )
