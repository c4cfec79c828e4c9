"""Session settings and per-run working folders.

Jobs that write (logs, quarantines, history snapshots, stream sinks) place
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach.  A fallback
folder is created only when that setting is absent, which happens in local
sessions such as tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are written for: UTC rendering, adaptive execution
# with skew-join splitting, a modest broadcast threshold, and no whole-stage
# code generation for methods too large for the JVM to compile (the parsing
# projections are wide; interpreted bytecode would be slower than plain
# expression evaluation).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "eventide",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if absent."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventide-runs/{job}-{uuid.uuid4().hex[:12]}"
