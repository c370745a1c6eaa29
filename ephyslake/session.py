"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "ephyslake", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE on, no web UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from spark.checkpoint.dir. Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ephyslake-"))
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """Folder beside Spark's own checkpoint files for tables the jobs write."""
    base = shared_dir(spark)
    return os.path.join(base, "ephyslake")


def write_bytes(spark: SparkSession, target: str, data: bytes) -> None:
    """Write one small file from the driver through the Hadoop file system, to any storage that Spark can write to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder on any storage that Spark can write to, unless it exists."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def folder_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number, bytes and last change of the files at a path; zeros if there is nothing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return 0, 0, 0
    content = files.getContentSummary(path)
    return content.getFileCount(), content.getLength(), files.getFileStatus(path).getModificationTime()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run pandas code on executors call this. The package is zipped
    in memory, written to the shared folder through the Hadoop file system
    (so any storage Spark can write to works) and added with addPyFile.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    target = os.path.join(checkpoint_root(spark), f"pyfiles-{app}", "ephyslake.zip")
    write_bytes(spark, target, buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
