"""Session-level helpers: shared work folders and settings the jobs rely on.

Jobs never create their own SparkSession; they take the caller's session and
only read (or, where unset, fill in) the settings they need.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir). When
    neither is set, a session on this machine alone gets a fresh folder; on a
    cluster that is an error, as every executor would write to its own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="malltide-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-specific folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/malltide/{job}-{uuid.uuid4().hex[:12]}"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Landed listings carry UTC instants and local times are stored as wall-clock
    ``timestamp_ntz``; every conversion in the library is explicit, so UTC keeps
    instant-to-wall-time casts free of daylight-saving surprises.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Bytes of rows that Spark hands a Python worker at a time.
ARROW_BATCH_BYTES = 8 * 1024 * 1024


def bound_arrow_batches(spark: SparkSession) -> None:
    """Bound the batches that Python workers get by their size, unless the session does.

    By default only their number of rows is bounded, so long texts could fill a
    worker's memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor-side Python workers.

    Operators that run Python on the executors (``mapInPandas``) call this
    once per application: the package is zipped on the driver and added with
    ``SparkContext.addPyFile``, which distributes it to every executor. On a
    cluster where the package is installed on the executors this is harmless.
    Batches for the workers get a bound on their size.
    """
    import os
    import zipfile

    bound_arrow_batches(spark)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="malltide-pkg-"), "malltide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _shipped.add(app)


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder (resolved first).

    Cuts the lineage of a frame that is reused or built up over many steps; the
    data is written to reliable storage, so a lost executor does not force the
    whole upstream plan to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def configure_for_scale(spark: SparkSession, input_bytes: int,
                        target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a run that reads about ``input_bytes``; returns what was set.

    * AQE re-plans joins from runtime sizes, coalesces small shuffle partitions
      and splits skewed ones (a hot contract, mall or plate);
    * the initial shuffle partition count gives each partition about
      ``target_partition_bytes`` of input, so a 100 TB run starts with enough
      partitions to keep each task's sort and aggregation buffers in memory;
    * file splits are capped at the same size so scan tasks stay balanced.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
