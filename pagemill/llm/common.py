"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..session import ship_package, small_batches, staged

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"
PAGES = "pages"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read(spark, folder, name)


_SPACE = re.compile(rb"[ \t-\r]")


def slices(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut only at white space."""
    at = 0
    while at < len(data):
        cut = _SPACE.search(data, at + size)
        stop = cut.start() if cut else len(data)
        yield data[at:stop]
        at = stop


def map_batches(df: DataFrame, func, schema: str) -> DataFrame:
    """``mapInArrow`` in small batches, with this package available on the workers."""
    def each(batches):
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    small_batches(df.sparkSession)
    return df.mapInArrow(each, schema)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document's id and text, the same for repeated rows; either may be null."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))


def held_out(doc_id: str, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold kept out of training.

    The fold is crc32 of the id's decimal text modulo ``folds``; a null id
    counts as empty text.
    """
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds)) == fold
