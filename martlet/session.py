"""Session helpers: recommended settings and the shared working folder.

Jobs that must cut lineage or stage intermediate tables write them under the
folder named by ``spark.checkpoint.dir``. On a cluster that is a shared file
system (HDFS, object store), and it must be set; only a single-machine
(``local``) session without it gets a temporary local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings a deployment should start from; sizes are tuned per cluster.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def working_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, taken from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        getter = getattr(spark.sparkContext, "getCheckpointDir", None)
        root = getter() if getter else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a local
        # folder is its shared folder.
        root = tempfile.mkdtemp(prefix="martlet-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the working root, for one staged table."""
    return f"{working_root(spark)}/martlet/{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Compressed input per shuffle partition and per reading task, and shuffled data that Spark may merge into one task. Columnar files of the
# shop's tables grow some 25-fold in memory, so that a task sorts or groups 100 to 200 MB at a time.
INPUT_PER_PARTITION = 4 << 20
INPUT_PER_READER = 16 << 20
SHUFFLED_PER_TASK = 8 << 20


def sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """``spark``, or a session like it with more shuffle partitions where ``input_bytes`` need them.

    With a fixed number of partitions each task's share grows with the input until it no longer
    fits in memory and is spilled to disk. The settings of ``spark`` itself stay as they are.
    """
    wanted = -(-input_bytes // INPUT_PER_PARTITION)
    if wanted <= shuffle_partitions(spark):
        return spark
    sized = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if sized.conf.get(name, None) != value:
            sized.conf.set(name, value)
    sized.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(wanted))
    sized.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLED_PER_TASK))
    sized.conf.set("spark.sql.files.maxPartitionBytes", str(INPUT_PER_READER))
    # A best seller's lines are split among tasks before they outgrow one.
    sized.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", str(2 * SHUFFLED_PER_TASK))
    return sized


def in_parallel(tasks: dict[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    Spark schedules jobs submitted from several threads concurrently; this is
    used for writes that do not depend on each other (landing tables, the
    four dimension merges, the stored mart tables).
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
