"""Access to the stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import ship_package, small_batches

SNAPSHOTS = "crawl_snapshots"
LABELS = "page_type_labels"
REQUESTS = "scrape_requests"
OUTPUTS = "crawl_outputs"
REPLIES = "model_replies"
WS_PAGES = "workspace_pages"
WS_BLOCKS = "workspace_blocks"
DB_SCHEMAS = "db_schemas"
DB_ROWS = "db_rows"
TOPICS = "research_topics"

SCAN_TASKS = "pagemill.scan.tasks"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under the folder ``base``."""
    ship_package(spark)
    small_batches(spark)
    return spark.read.parquet(base.rstrip("/") + "/" + name + ".parquet")


#: Bytes of files that a micro-batch takes.
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None, schema=None) -> DataFrame:
    """The table ``name`` under ``base`` as a file stream.

    Files named ``<name>*.parquet`` arriving in ``base``, or part files in
    folders of such a name, are picked up in arrival order; other tables in the
    same folder are skipped.  A micro-batch takes what has arrived, up to
    ``BATCH_BYTES``, or ``files_per_batch`` files if given.  Each batch has fixed
    costs and looks at what earlier ones wrote, so a backlog of many small files
    must not become as many batches.  Without ``schema`` it is read from the files already present.
    """
    ship_package(spark)
    small_batches(spark)
    files = base.rstrip("/") + "/" + name + "*.parquet"
    if schema is None:
        schema = spark.read.parquet(files).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(files)


def path(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name + ".parquet"


def spread(scan: DataFrame) -> DataFrame:
    """``scan`` dealt over as many tasks as the setting ``SCAN_TASKS`` says, or as it is stored without it.

    A table stored as one large row group scans as a single task, which
    leaves CPU-heavy parsing to one core; the setting is for such tables.
    Tables of many files need none, and dealing them out again would shuffle
    all their HTML.
    """
    tasks = scan.sparkSession.conf.get(SCAN_TASKS, None)
    return scan.repartition(int(tasks)) if tasks else scan
