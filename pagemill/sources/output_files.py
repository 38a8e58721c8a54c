"""Import crawler output files from a folder that keeps growing.

The table of imported files is also the memory of what was read: a run lists
the folder, leaves out every path the table holds, and reads the rest.  So a
run that stops halfway loses nothing and repeats nothing, whichever of its
rows were already written.

Folders are listed and files are read on the executors.  Crawler files are
small and many, so tasks take as many of them as make up a fixed number of
bytes, each file counting a little more than its size for being opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import udfs
from ..operators.results import SOURCE_TAG
from ..session import scratch_dir, ship_package

#: Bytes that a task reads, and what opening a file costs in bytes.
TASK_BYTES, OPEN_BYTES = 128 << 20, 64 << 10
#: Bytes of file contents handed on at a time.
BATCH_BYTES = 16 << 20
IMPORTED = "path string, run string, source string, json string, error string, readable boolean"


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.removeprefix("file:") if folder.startswith("file:/") else folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` (below ``folder``) and ``size`` of all files, empty ones too; one task per folder and level.

    Names that start with a dot or an underscore are unfinished and left out.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for b in batches:
            for below in b.column(0).to_pylist():
                found = [i for i in files.get_file_info(fs.FileSelector(f"{root}/{below}")) if not i.base_name.startswith((".", "_"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.path[len(root):].strip("/") for i in found], pa.string()), pa.array([i.size for i in found], pa.int64()),
                     pa.array([i.type == fs.FileType.Directory for i in found], pa.bool_())], ["path", "size", "is_folder"])

    listing = scratch_dir(spark, "file_listing")
    folders = spark.createDataFrame([("",)], "path string")
    level = 0
    while folders.limit(1).count():
        folders.repartition("path").mapInArrow(each, "path string, size long, is_folder boolean").write.parquet(f"{listing}/level={level}")
        folders = spark.read.parquet(f"{listing}/level={level}").filter("is_folder").select("path")
        level += 1
    return spark.read.parquet(listing).filter("NOT is_folder").select("path", "size")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """``path`` and ``content`` (as text) of the listed files, packed into tasks by size."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _filesystem(folder)
        for b in batches:
            paths, contents, size = [], [], 0
            for path in b.column(0).to_pylist():
                with source.open_input_stream(f"{root}/{path}") as f:
                    contents.append(f.read().decode("utf-8", "replace"))
                paths.append(path)
                size += len(contents[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents)], ["path", "content"])
                    paths, contents, size = [], [], 0
            if paths:
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents)], ["path", "content"])

    total = files.agg(F.sum(F.col("size") + OPEN_BYTES)).first()[0] or 0
    return files.select("path").repartition(total // TASK_BYTES + 1).mapInArrow(each, "path string, content string")


def imported(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``run``, ``source``, ``json`` and ``error`` of every file imported so far.

    ``readable`` tells files with a result from those that could not be read;
    the two are stored apart, so a filter on it reads only one kind.
    """
    try:
        return spark.read.schema(IMPORTED).parquet(root + "/files")
    except AnalysisException:
        return spark.createDataFrame([], IMPORTED)


def import_files(spark: SparkSession, folder: str, root: str, run: str) -> int:
    """One run: import the files in ``folder`` that the table under ``root`` does not hold; returns how many.

    A file counts as read under its name, so one that is written anew under
    the same name is not read again.  ``run`` marks the rows of this run.
    """
    ship_package(spark)
    new = list_files(spark, folder).join(imported(spark, root).select("path"), "path", "left_anti")
    path = scratch_dir(spark, "new_files")
    new.write.parquet(path)
    new = spark.read.parquet(path)
    count = new.count()
    if count:
        parsed = read_files(new, folder).select("path", udfs.canonical_json("content", SOURCE_TAG).alias("j"))
        ok = F.col("j.error").isNull()
        parsed.select("path", F.lit(run).alias("run"), F.when(ok, SOURCE_TAG).alias("source"), F.col("j.json").alias("json"),
                      F.when(~ok, F.concat(F.lit("Cannot read output: "), F.col("j.error"))).alias("error"), ok.alias("readable")) \
            .write.mode("append").partitionBy("readable").parquet(root + "/files")
    return count
