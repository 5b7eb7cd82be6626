"""Session helpers: where jobs keep their intermediate tables and outputs.

Jobs write intermediate tables and results under the shared folder that the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session. Only a single-machine session (``local`` master) without that setting
gets a fresh folder of its own, so that tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and written tables of this session."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tipoff-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/tipoff/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and return it read back.

    Used between pipeline stages whose output is read more than once: later
    reads prune columns, the lineage is cut, and the table outlives any lost
    executor.
    """
    path = job_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def local_session(app: str = "tipoff", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A single-machine session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("TIPOFF_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
