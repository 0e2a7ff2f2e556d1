"""Session settings and the shared work folder.

Jobs that write tables (reports, feature blocks, streaming checkpoints) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions; timestamps
# are read and written in UTC; checkpoints are compressed and removed once
# their DataFrame is gone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "basketlens",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local default would break
    as soon as the job runs on more than one host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = posixpath.dirname(current.rstrip("/"))
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for one job's outputs from one data folder, under the shared root.

    Stable, so that a rerun overwrites its own earlier output instead of leaving a
    second copy beside it; named after the data folder, so that the same job over
    other data does not.
    """
    source = data_dir.rstrip("/")
    key = f"{posixpath.basename(source)}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return posixpath.join(shared_root(spark), "basketlens", key, *parts)
