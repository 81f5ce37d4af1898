"""Session helpers: a configured local session and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "rivulet") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system (HDFS, S3, ...).
    Only a local-mode session without the setting gets a private folder,
    which is then registered as the session's checkpoint directory.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            return spark.sparkContext.getCheckpointDir() or root
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="rivulet-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python inside tasks (grouped pandas functions, the sensor
    state) reference functions of this package. In local mode it is zipped
    into a driver temporary folder and shipped with ``addPyFile``. On a
    cluster nothing is written locally: deploy the package with the
    application (``spark-submit --py-files`` or an installed wheel).
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if getattr(sc, "_rivulet_shipped", False):
            return
        if sc.master.startswith("local"):
            _ship(sc)
        sc._rivulet_shipped = True


_SHIP_LOCK = threading.Lock()


def _ship(sc) -> None:
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    zpath = os.path.join(tempfile.mkdtemp(prefix="rivulet-pkg-"), "rivulet.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(zpath)
