"""Customer master jobs over the ``account_holders`` and ``holder_changes`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.holders import apply_changes, usable
from ledgerlens.session import work_dir
from ledgerlens.sinks.tables import VersionedParquetTable
from ledgerlens.sources.tables import read_table


def apply_holder_changes(spark: SparkSession, tables_dir: str, target: VersionedParquetTable | None = None, quarantine: str | None = None) -> DataFrame:
    """The customers after all changes of the feed, written as a new version of the table that decision jobs look customers up in.

    Changes without a customer code or a known operation are written to ``quarantine``.
    Both go under the session's checkpoint folder by default.
    """
    changes = read_table(spark, tables_dir, "holder_changes")
    changes.where(~usable()).write.parquet(quarantine or work_dir(spark, "unusable-holder-changes"))
    target = target or VersionedParquetTable(work_dir(spark, "account-holders"))
    target.replace(apply_changes(read_table(spark, tables_dir, "account_holders"), changes), skip_empty=False)
    return target.read(spark)


# ------------------------------------------------------------------ reference SQL

CURRENT_HOLDERS_SQL = """
WITH last AS (
    SELECT * FROM holder_changes WHERE cod_cli IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY cod_cli ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM account_holders WHERE cod_cli NOT IN (SELECT cod_cli FROM last)
UNION ALL
SELECT cod_cli, nome, idade, gerente_conta, conta_corrente, tipo_conta_corrente, score_credito FROM last WHERE op = 'upsert'
"""
