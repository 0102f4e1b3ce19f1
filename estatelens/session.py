"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "estatelens") -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, laptops)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    That is ``spark.checkpoint.dir`` or the context's checkpoint folder.  Where a
    session names neither, it is a folder on the session's default file system.  On a
    cluster that must not be the machines' own disks, so there this raises an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/tmp/estatelens")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.getUri().getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = files.makeQualified(path).toString()
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/estatelens/{purpose}/{uuid.uuid4().hex}"
