"""Session helpers: a configured SparkSession and the shared folder for written state."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Settings the warehouse jobs rely on. Adaptive execution re-plans joins and
# coalesces or splits skewed shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tasks of this size sort and hash in memory: sorted keys take a few bytes a row when stored or
    # shuffled, and fifty times as much in a task. Keys with more rows than that, such as an account
    # with a tenth of all order lines, are split between tasks when they are joined.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "12m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Generated code for wide cleansing projections can exceed the JVM's 8 KB limit for
    # JIT compilation; without this flag such stages run interpreted, several times slower.
    # It only takes effect when the JVMs are started with these settings.
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


STORED_BYTES_PER_PARTITION = 4 << 20  # compressed columns; shuffled rows take about four times as much


def get_session(master: str | None = None, app_name: str = "strata", conf: dict | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs depend on; safe to call on a session we did not build."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.sources.partitionOverwriteMode",
        "spark.sql.parquet.datetimeRebaseModeInWrite",
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ):
        spark.conf.set(key, DEFAULT_CONF[key])


def size_shuffles(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> None:
    """Let shuffles start with more partitions the larger the tables are, so that tasks don't grow with them.

    Adaptive execution joins small partitions but never splits them up, except for skewed joins."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = [spark._jvm.org.apache.hadoop.fs.Path(folder, f"{table}.parquet") for table in tables]
    stored = sum(files.getContentSummary(path).getLength() for path in paths if files.exists(path))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(stored / STORED_BYTES_PER_PARTITION))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written warehouse state.

    Read from ``spark.checkpoint.dir``. Only a local session with no setting gets a
    fresh temporary folder; a cluster without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared state root, unique to one run."""
    return f"{state_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def source_tag(source_dir: str) -> str:
    """A short folder-safe label for a source folder."""
    base = os.path.basename(os.path.normpath(source_dir)) or "source"
    return "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas functions refer to it by module).

    Zips the installed package once per process and adds it with ``addPyFile``, which
    distributes it to every executor; a no-op for a SparkContext already given it.
    """
    import shutil

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="strata-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "strata"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
