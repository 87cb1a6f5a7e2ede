"""Session helpers: a local session for tests and tools, and the shared folder
used to cut lineage and hold written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A local[N] session with the settings this library is tested with.

    A checkpoint folder is created only when the caller gives none, as a fresh
    temporary folder on this machine (local mode only)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName("matchlake")
               .config("spark.driver.memory", memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    if not (extra or {}).get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir",
                                 tempfile.mkdtemp(prefix="matchlake-ckpt-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, the same in every
    session with that setting, so that written tables and saved progress are found
    again. (Checkpoints themselves go to a subfolder that each session names anew.)

    On a cluster it must be configured (a machine-local folder would vanish with
    an executor). In local mode an unset folder is replaced by a new temporary
    one, because every process there shares one disk."""
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    d = sc.getCheckpointDir()
    if conf and not d:
        sc.setCheckpointDir(conf)
    if conf or d:
        return (conf or d).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
            "before running jobs that cut lineage or write tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where one result feeds many jobs (model fits, folds): later jobs
    read the saved partitions instead of recomputing the plan, and a lost
    executor does not force recomputation from the raw tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of a written table: under ``root`` when given, else under the
    shared folder's ``tables/``."""
    base = root.rstrip("/") if root else f"{shared_dir(spark)}/tables"
    return f"{base}/{name}"


def fresh_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, never used folder for one run's intermediate output."""
    return table_path(spark, f"{name}/run-{uuid.uuid4().hex}", root)


def input_key(data_dir: str) -> str:
    """Short stable name of an input folder, so that each input gets its own
    default output tables."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
