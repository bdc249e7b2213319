"""Spark session settings and the shared checkpoint location.

Every job in this library is written against a plain ``SparkSession``. The
settings below are the ones the jobs rely on for correct results (UTC session
time) and for good plans at scale (adaptive execution, skew-join splitting).
On a cluster they normally come from the deployment; ``get_session`` exists
for command-line runs and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings the library expects; a cluster may set more, never fewer.
REQUIRED_CONF = {
    # All record times are UTC; labels such as 'HH:mm:ss' must be UTC too.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed
    # join partitions (a hot product or customer), and turn a join into a
    # broadcast only when the measured size of one side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "stockflow",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the settings the library relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system every
    executor can reach), and a cluster without one is an error. Only in a local
    session that names none, as in tests, a fresh folder under the system
    temporary directory is chosen and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Set by setCheckpointDir (a uuid folder under the directory given there).
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="stockflow-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names; ``*`` stands for any name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath)) if "*" in path else bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it is absent, on whatever file system the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def ensure_utc(spark: SparkSession) -> None:
    """Record times are UTC and every day boundary and clock label is computed
    in UTC, so jobs run with a UTC session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
