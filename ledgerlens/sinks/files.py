"""File writers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


# Keep leading and trailing spaces of values (Spark's CSV writer trims them by default).
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_sink(df: DataFrame, folder: str) -> None:
    """Part files with ',' separator and no header; fails if the folder exists. Values
    are written unchanged."""
    df.write.options(**KEEP_SPACES).csv(folder)


def csv_single_file_sink(df: DataFrame, file_path: str, sep: str = ";", header: bool = True) -> str:
    """One named CSV file with a header, replacing any file of that name.

    The rows are written by one task into a staging folder beside the target (only the
    write is single-task; the plan feeding it stays parallel), then the part file is
    renamed onto the target name in one atomic file-system rename. Meant for small
    results such as reconciliation reports. Returns the target path.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(file_path)
    staging_path = f"{file_path}.staging-{uuid.uuid4().hex[:12]}"
    df.repartition(1).write.options(**KEEP_SPACES).csv(staging_path, sep=sep, header=header, mode="errorifexists")
    staging = jvm.org.apache.hadoop.fs.Path(staging_path)
    fs = staging.getFileSystem(hconf)
    parts = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging_path}, found {len(parts)}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), hconf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    fc.rename(parts[0], target, options)
    fs.delete(staging, True)
    return file_path


def json_records_sink(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """JSON Lines records with null fields kept."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(folder)
