"""Nearest neighbours by cosine through a permutation index.

A few hundred stored vectors serve as pivots.  Every vector is represented by
the order in which the pivots are near to it, and posted in the inverted files
of its nearest pivots.  A query visits the files of its own nearest pivots and
ranks what it finds there by the footrule distance between the two orders;
the best of each file are then ranked by their true cosine.

Equal vectors are indexed once, with their smallest ids.  Long files are cut
into parts of bounded size and the queries go to every part, so no task holds
a whole file, and nothing but the pivots passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import EMBEDDINGS, map_batches, read, staged
from ..session import ship_package

PIVOTS = 256
#: The smallest type that holds a place among the pivots: every posting carries all places of its vector.
PLACE = np.min_scalar_type(PIVOTS - 1)
#: Inverted files in which a vector is posted, and which a query visits.
POSTED, VISITED = 8, 48
#: Share of a file's part, and the least number of vectors, whose true cosine is computed.
RERANKED, RERANKED_LEAST = 0.05, 64
#: Vectors in one part of an inverted file.
PART = 8192
NEIGHBOURS = 5
#: Every such id is a query.
QUERY_EVERY = 50


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of vectors that have a direction."""
    v = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vectors.select(F.col("vec_id").cast("long"), v.alias("v")).filter(
        "vec_id IS NOT NULL AND v IS NOT NULL").filter(F.forall("v", finite) & F.exists("v", lambda x: x != 0))


def _distinct(vectors: DataFrame, ids: int) -> DataFrame:
    """Each different vector once, with its ``ids`` smallest ids."""
    first = F.row_number().over(Window.partitionBy(F.xxhash64("v"), "v").orderBy("vec_id"))
    return vectors.dropDuplicates().withColumn("n", first).filter(F.col("n") <= ids) \
        .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _orders(rows: DataFrame, pivots: np.ndarray, files: int) -> DataFrame:
    """Adds ``places`` (each pivot's place in the vector's order) and its ``files`` nearest pivots."""
    def each(batches):
        for b in batches:
            v = np.stack(b.column(0).to_numpy(zero_copy_only=False))
            order = np.argsort(-(_unit(v) @ pivots.T), axis=1, kind="stable").astype(np.int16)
            places = np.empty(order.shape, PLACE)
            np.put_along_axis(places, order, np.arange(order.shape[1], dtype=PLACE)[None], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array(order[:, :files].astype(np.int32).tolist(), pa.list_(pa.int32()))], ["v", "ids", "places", "files"])

    return map_batches(rows.select("v", "ids"), each, "v array<double>, ids array<long>, places binary, files array<int>")


def _search(keep: int):
    """Within one part of an inverted file: the best vectors for each query, by footrule and then cosine."""
    def each(posts: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if posts.num_rows and queries.num_rows:
            places, asked = (np.array([np.frombuffer(p, PLACE) for p in t["places"].to_pylist()], np.int16) for t in (posts, queries))
            v, q = (_unit(np.stack(t["v"].to_numpy())) for t in (posts, queries))
            ids, query_ids = posts["ids"].to_pylist(), queries["ids"].to_pylist()
            gaps = np.empty_like(places)  # one array for all queries: a new one for each costs more than the sums
            n = min(len(v), max(RERANKED_LEAST, int(RERANKED * len(v))))
            for i in range(len(q)):
                np.abs(np.subtract(places, asked[i], out=gaps), out=gaps)
                footrule = gaps.sum(axis=1, dtype=np.int32)
                near = np.argpartition(footrule, n - 1)[:n]
                score = (v[near] * q[i]).sum(axis=1)  # unlike a matrix product, the same for equal rows everywhere
                best = np.argsort(-score, kind="stable")
                # Ties with the last place stay in, so that the smallest ids can win them.
                for k in best[score[best] >= score[best[min(keep, n) - 1]] - 1e-12]:
                    out[0].append(query_ids[i][0])
                    out[1].append(ids[near[k]])
                    out[2].append(score[k])
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.list_(pa.int64())), pa.array(out[2], pa.float64())],
                        ["query", "ids", "score"])

    return each


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors found for each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both tables need ``vec_id`` and ``embedding`` of one length; other columns
    are ignored.  A query's own id is no neighbour of it.  ``score`` is the
    cosine of the stored vectors in double precision; equal scores rank by the
    smaller id.  Vectors that are null, zero, or hold a null or non-finite
    number take no part, so such a query has no rows.  Repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    stored = staged(_distinct(_usable(vectors), neighbours + 1), "nearest_vectors")
    asked = staged(_usable(queries).dropDuplicates(), "nearest_queries")
    chosen = stored.orderBy(F.xxhash64("ids")).limit(PIVOTS).select("v").collect()
    if not chosen:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    pivots = _unit(np.array([r[0] for r in chosen], float))
    posts = staged(_orders(stored, pivots, POSTED), "nearest_index").withColumn("file", F.explode("files"))
    parts = staged(posts.groupBy("file").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")), "nearest_files")
    posts = posts.join(parts, "file").withColumn("part", F.pmod(F.xxhash64("ids"), F.col("parts")).cast("int"))
    # Equal queries search once, under their smallest id.
    alike = staged(asked.groupBy("v").agg(F.array(F.min("vec_id")).alias("ids")), "nearest_asked")
    visits = _orders(alike, pivots, VISITED).withColumn("file", F.explode("files")).join(parts, "file") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["file", "part", "ids", "v", "places"]
    found = posts.select(columns).groupBy("file", "part").cogroup(visits.select(columns).groupBy("file", "part")) \
        .applyInArrow(_search(neighbours + 1), "query long, ids array<long>, score double")
    best = found.select("query", F.explode("ids").alias("vec_id"), "score").dropDuplicates(["query", "vec_id"])
    each_query = asked.join(alike.select("v", F.col("ids")[0].alias("query")), "v").withColumnRenamed("vec_id", "query_id")
    pairs = each_query.join(best, "query").filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def run_nearest(spark, folder):
    vectors = read(spark, folder, EMBEDDINGS)
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
