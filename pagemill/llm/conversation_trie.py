"""A prefix trie over conversations: which openings they share, and how much text that saves.

1. Every conversation is cut into blocks of ``BLOCK`` turns.  Each turn gets
   the digest of the whole conversation up to it, so equal digests mean equal
   openings.  Texts themselves are never moved.
2. Conversations are first grouped by whole blocks.  Where only one block
   follows an opening, all that pass it agree on every turn inside, and its
   turns are nodes as they stand.  Only where sibling blocks diverge are
   their turns compared one by one, each different block counting once with
   the number of its conversations.
3. A node is named by its smallest conversation and its depth.  The nodes of
   one conversation form a path, and each path hangs from a node of another.
   Sums over subtrees are sums over hanging paths, found by doubling the
   distance looked down in every round, then running sums along each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches, staged

#: Turns per block.
BLOCK = 4
ROOT = b""
NO_ENDS = hashlib.sha256().hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of conversations whose turns arrive in order; only the last one of a conversation may be short."""
    schema = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("before", pa.binary()),
                        ("prefixes", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())])
    rows, started = [], False
    conv, start, before, prefixes, sizes = None, 0, ROOT, [], []

    def flush(last):
        nonlocal start, before, prefixes, sizes
        rows.append((conv, start, before, prefixes, sizes, last))
        if prefixes:
            start, before = start + len(prefixes), prefixes[-1]
        prefixes, sizes = [], []

    def batch():
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return out

    for b in batches:
        for conv_id, digest, size in zip(*[c.to_pylist() for c in b.columns]):
            if not started or conv_id != conv:
                if started:
                    flush(True)
                started, conv, start, before = True, conv_id, 0, ROOT
            if digest is None:
                continue
            if len(prefixes) == BLOCK:
                flush(False)
            prefixes.append(hashlib.md5((prefixes[-1] if prefixes else before) + digest).digest())
            sizes.append(size)
        if len(rows) > 1000:
            yield batch()
    if started:
        flush(True)
        yield batch()


def conversation_blocks(conversations: DataFrame) -> DataFrame:
    """Per conversation and block: turns before it, digest there, digests and text lengths of its turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    is_turn = F.col("turn").isNotNull() | F.col("role").isNotNull() | F.col("text").isNotNull()
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.when(is_turn, F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))).alias("digest"),
        F.char_length(text).cast("long").alias("size"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return map_batches(ordered.select("conv_id", "digest", "size"), _blocks,
                       "conv_id long, start long, before binary, prefixes array<binary>, sizes array<long>, last boolean")


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every distinct opening: ``digest``, ``parent``, ``depth``, ``size`` of its last text, ``n_convs`` and ``conv_id``."""
    different = staged(blocks.filter(F.size("prefixes") > 0).groupBy("start", "before", "prefixes", "sizes")
                       .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie_blocks")
    # All conversations start at the root, so first blocks are compared without asking whether they diverge.
    first, later = different.filter("start = 0"), different.filter("start > 0")
    forks = later.groupBy("before").count().filter("count > 1").select("before")
    turns = lambda df: df.select("start", "before", "prefixes", "n_convs", "conv_id", F.posexplode(F.arrays_zip("prefixes", "sizes"))) \
        .select(F.col("col.prefixes").alias("digest"), F.expr("IF(pos = 0, before, prefixes[pos - 1])").alias("parent"),
                (F.col("start") + F.col("pos") + 1).alias("depth"), F.col("col.sizes").alias("size"), "n_convs", "conv_id")
    agreed = turns(later.join(forks, "before", "left_anti"))
    refined = turns(first.unionByName(later.join(forks, "before", "left_semi"))).groupBy("digest", "parent", "depth", "size") \
        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    root = blocks.filter("start = 0").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0") \
        .select(F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                F.lit(0).cast("long").alias("size"), "n_convs", "conv_id")
    return agreed.unionByName(refined).unionByName(root)


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per ``digest`` the hash of its conversation ids, which stream by in ascending order."""
    def each(batches):
        names, types = ["digest", "ends_sha256"], [pa.binary(), pa.string()]
        now, sha, rows = None, None, []
        for b in batches:
            for digest, conv_id in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if digest == now:
                    sha.update(b",%d" % conv_id)
                    continue
                if sha:
                    rows.append((now, sha.hexdigest()))
                now, sha = digest, hashlib.sha256(b"%d" % conv_id)
            if len(rows) > 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if sha:
            rows.append((now, sha.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return map_batches(ends.repartition("digest").sortWithinPartitions("digest", "conv_id"), each, "digest binary, ends_sha256 string")


def _path_totals(paths: DataFrame) -> DataFrame:
    """``saved`` and ``leaves`` of each path together with all paths that hang below it.

    ``paths``: ``conv_id``, ``above`` (the path it hangs from), ``saved`` and
    ``leaves``.  After round k the sums cover 2^k levels, and ``above`` is as
    many levels up; paths that have none so high drop out of the search.
    """
    now = staged(paths, "trie_paths")
    top = now.filter("above IS NULL").select("conv_id").first()
    while now.filter("above IS NOT NULL").limit(1).count():
        gains = now.filter("above IS NOT NULL").groupBy(F.col("above").alias("conv_id")) \
            .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        # Most paths may hang from the top one, which hangs from nothing: they need no look-up.
        higher = now.filter("above IS NOT NULL").select(F.col("conv_id").alias("above"), F.col("above").alias("higher"))
        searching = now.select("conv_id", F.when(F.col("above") != top[0], F.col("above")).alias("above")).filter("above IS NOT NULL")
        moved = searching.join(higher, "above").select("conv_id", F.col("higher").alias("above"))
        now = staged(now.drop("above").join(gains, "conv_id", "left").join(moved, "conv_id", "left").select(
            "conv_id", "above", (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves")), "trie_paths")
    return now


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening (node) of the conversations, the empty one included.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are taken in ascending order, null ones first,
    those of one number in a fixed order.  A null role or text counts as empty.
    A row in which turn, role and text are all null is no turn; it only makes
    sure that its conversation counts.  Rows without ``conv_id`` are left out.
    An empty table gives no rows.

    ``conv_id`` (the smallest conversation that starts with it) and ``depth``
    name a node, ``parent_conv_id`` with ``depth - 1`` its parent.  ``n_convs``
    conversations start with it; ``n_children`` nodes follow it; ``n_leaves``
    nodes in its subtree have no children.  ``saved_tokens`` is the text, in
    characters, that storing each node of the subtree once saves.
    ``ends_sha256`` hashes the ids of conversations that end here.
    """
    blocks = staged(conversation_blocks(conversations.filter("conv_id IS NOT NULL")), "trie_conversations")
    nodes = staged(_nodes(blocks), "trie_nodes")
    ends = _end_hashes(blocks.filter("last").select(F.coalesce(F.try_element_at("prefixes", F.lit(-1)), "before").alias("digest"), "conv_id"))
    paths = nodes.groupBy("conv_id").agg(F.min_by("parent", "depth").alias("parent"), F.min("depth").alias("top"),
                                         F.max("depth").alias("bottom"), F.sum((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    # Both the parents of paths and the ends of conversations are found by digest, in one join.
    wanted = paths.filter("parent IS NOT NULL").select(F.col("parent").alias("digest"), F.col("conv_id").alias("path")) \
        .unionByName(ends, allowMissingColumns=True)
    found = staged(wanted.join(nodes.select("digest", "conv_id", "depth"), "digest").drop("digest"), "trie_found")
    hanging = found.filter("path IS NOT NULL").select("path", F.col("conv_id").alias("above"), "depth")
    forked = hanging.select(F.col("above").alias("conv_id"), F.col("depth").alias("bottom")).distinct().withColumn("forked", F.lit(1))
    lone = paths.join(forked, ["conv_id", "bottom"], "left").select("conv_id", "saved", (1 - F.coalesce("forked", F.lit(0))).cast("long").alias("leaves"))
    totals = _path_totals(lone.join(hanging.select(F.col("path").alias("conv_id"), "above"), "conv_id", "left")
                          .select("conv_id", "above", "saved", "leaves"))
    below = hanging.join(totals.select(F.col("conv_id").alias("path"), "saved", "leaves"), "path")
    none = lambda name, kind="long": F.lit(None).cast(kind).alias(name)
    notes = below.select(F.col("above").alias("conv_id"), "depth", F.lit(1).alias("kids"), "saved", "leaves", none("parent_conv_id"),
                         none("ends_sha256", "string")) \
        .union(below.join(paths.select(F.col("conv_id").alias("path"), "top"), "path")
               .select("path", "top", F.lit(0), F.lit(0), F.lit(0), "above", none("ends_sha256", "string"))) \
        .union(found.filter("path IS NULL").select("conv_id", "depth", F.lit(0), F.lit(0), F.lit(0), none("parent_conv_id"), "ends_sha256")) \
        .groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in ("kids", "saved", "leaves")],
                                         F.max("parent_conv_id").alias("head_parent"), F.max("ends_sha256").alias("ends_sha256"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    path = "OVER (PARTITION BY conv_id ORDER BY depth DESC)"
    return nodes.select("conv_id", "depth", "n_convs", "size").join(notes, ["conv_id", "depth"], "left") \
        .withColumn("n_children", zero("kids") + F.expr(f"IF(lag(depth) {path} IS NULL, 0, 1)")) \
        .withColumn("own_saved", zero("saved") + (F.col("n_convs") - 1) * F.col("size")) \
        .withColumn("own_leaves", zero("leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)) \
        .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("head_parent", "conv_id")).alias("parent_conv_id"),
                "n_convs", "n_children", F.expr(f"sum(own_leaves) {path}").alias("n_leaves"),
                F.expr(f"sum(own_saved) {path}").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
