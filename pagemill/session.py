"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pagemill",
                  scan_tasks: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    On a cluster, pass the cluster's master and a shuffle partition count of
    roughly input bytes / 128 MB; AQE coalesces small partitions and splits
    skewed ones at run time.  ``scan_tasks`` deals table scans out before their
    pages are parsed; set it only for tables stored as a single file.
    """
    builder = SparkSession.builder if scan_tasks is None else SparkSession.builder.config("pagemill.scan.tasks", str(scan_tasks))
    return (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which a cluster sets to
    shared storage.  When it is unset on a single machine (a laptop or a test)
    a folder under the system temporary directory is configured once for the
    session; on a cluster that would be a different disk for every executor,
    so it is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        base = os.path.join(os.environ.get("TMPDIR", "/tmp"), "pagemill-checkpoints")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/" + job + "/" + uuid.uuid4().hex


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from the stored rows: they neither repeat the work
    nor depend on the executors that did it, and Spark knows the real size of
    the table when it chooses between join strategies.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows sent to a Python worker at a time, and the bytes after which fewer must do.
BATCH_ROWS, BATCH_BYTES = 1000, 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to ``BATCH_ROWS`` rows or about ``BATCH_BYTES``, whichever comes first.

    Pages and texts can be long: Spark's default would hold ten times as many
    at once, on both sides, whatever their size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The UDFs are defined in this package, so workers unpickle references to
    it.  Once per Spark context the package is zipped and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="pagemill-pkg-"), "pagemill.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
