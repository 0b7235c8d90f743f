"""Session helpers: a tuned local session for development, and the shared work folder.

Jobs that keep progress (stream checkpoints, per-batch outputs, exports) write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared
storage on a cluster; only a local session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest generated method (bytes of bytecode) kept in whole-stage codegen: the HotSpot
# JIT does not compile larger methods, so such a stage is better run unfused.
JIT_METHOD_LIMIT = 8000
METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def local_session(app_name: str = "ledgerlens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(METHOD_LIMIT_KEY, str(JIT_METHOD_LIMIT))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set, a local session gets a fresh temporary folder; any other master must name one.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for master {master}")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerlens/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A plain file-system path for tools that need one (an embedded database)."""
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, on whatever file system the path names; none without the folder."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [status.getPath().getName() for status in p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)]
