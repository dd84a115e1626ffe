"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that jobs use for checkpoints and published tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
DEFAULT_CHECKPOINT_DIR = "/tmp/checkpoints/reelflow"


def local_session(app_name: str = "reelflow", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with settings suited to small data.

    On a cluster, create the session with the cluster's own settings instead;
    the library only relies on AQE being on and on ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    distribute_package(spark)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_SHIPPED: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Pandas UDFs and ``mapInPandas`` functions live in this package, so the
    workers must be able to import it. When it is not installed on the
    cluster's nodes, this zips the package on the Spark driver and ships it
    with ``SparkContext.addPyFile`` (once per application).
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="reelflow-package-")
    archive = shutil.make_archive(os.path.join(staging, "reelflow"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep level checkpoints, saved models and published tables below it,
    so it must be a folder every executor can reach (HDFS, S3, a shared mount).
    Where the setting is missing, a folder on the default file system serves,
    unless that is each machine's own disk.
    """
    distribute_package(spark)
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        sc = spark.sparkContext
        default = sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        if default.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        # Without a scheme Spark takes the path on its default file system.
        spark.sparkContext.setCheckpointDir(DEFAULT_CHECKPOINT_DIR)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    Passing the same ``run_id`` again resumes that run; without one every call
    gets a fresh folder.
    """
    return f"{checkpoint_root(spark)}/reelflow/{job}/{run_id or uuid.uuid4().hex}"
