"""Session settings and the shared work folder every job writes to.

Jobs never pick a machine-local folder on their own: outputs, topic folders and
checkpoints live under the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage. Only a local session without that setting
gets a fresh temporary folder, so tests and single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for any text rendering of time, adaptive
# execution for runtime re-planning (coalescing, skew splits, broadcast
# conversion with the size measured at run time).
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on and return the session."""
    for key, value in _SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session. A local session without the setting gets a new
    temporary folder; any other master must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltline-ckpt-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/voltline-runs/{job}-{uuid.uuid4().hex[:12]}"


_UNKNOWN_SIZE = 1 << 62  # sizes from here on are the optimizer's stand-in for an unknown one
_UNPACKED = 8  # times the room of compressed files that their rows take in a task


def partition_count(df) -> int:
    """Partitions for an explicit repartition of ``df``: about one per advisory size.

    Uses the sizes of the tables that ``df`` reads (an estimate of a join would
    multiply those of its sides), files at what their rows take once they are
    unpacked, as a task sorts and adds those up in memory, and the adaptive advisory
    partition size, and at least one per core. There is no upper bound, so
    partitions do not grow with the data. Rows that come from no table have no
    known size and get ``spark.sql.shuffle.partitions``.
    An explicit count is needed where the hash partitioning must survive a
    checkpoint, and adaptive execution does not coalesce such a repartition.
    """
    spark = df.sparkSession
    target = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    sizes = [int(str(leaf.stats().sizeInBytes())) * (_UNPACKED if leaf.nodeName() == "LogicalRelation" else 1) for leaf in leaves]
    if max(sizes) >= _UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, -(-sum(sizes) // max(target, 1)))


def _bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    text = text.strip().lower()
    number = text.rstrip("bkmgt")
    unit = text[len(number):] or "b"
    return int(float(number) * units.get(unit, 1))
