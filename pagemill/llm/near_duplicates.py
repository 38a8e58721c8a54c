"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

1. Every document gets a 64-bit fingerprint: the bitwise majority over the
   hashes of its word shingles.  Documents with one fingerprint are collapsed
   to it before anything is compared.
2. The 64 bits are cut into a ring of five segments.  If two fingerprints
   differ in at most t bits, the ring has a segment from which every run of l
   consecutive segments differs in at most l * t / 5 bits (the pigeonring
   principle).  For t = 2 the first two segments of that run must be equal, so
   fingerprints meet in buckets keyed by two neighbouring segments, and a pair
   goes on to the full Hamming check only if its whole run keeps the budgets.
3. A bucket holding many different fingerprints (large families of near
   copies) is not compared pairwise.  Each of its fingerprints is posted under
   itself and its 64 one-bit changes: two fingerprints at most two bits apart
   share such a posting, and no posting can hold more than 65 of them.
4. Links form components over fingerprints, and documents take the smallest
   document id of their component.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import DOCUMENTS, map_batches, read, staged
from .components import components

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Start and width of each segment of the ring.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Different fingerprints up to which a bucket is compared pairwise.
BUCKET = 64
#: Shingle hashes added up at a time.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles.

    A-Z are lower-cased; words are runs without ASCII white space.  A text of
    fewer words than ``shingle`` is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    starts = [0, *ends[:len(words) - size]]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), SLICE):
        hashes = np.array([digest(joined[s:e - 1], SEED)
                           for s, e in zip(starts[at:at + SLICE], ends[size - 1 + at:size - 1 + at + SLICE])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""
    def each(batches):
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps)], ["doc_id", "fp"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), each,
                       "doc_id long, fp long")


def _key(segment: int):
    """Bits of two neighbouring segments, and which two they are."""
    masks = [((1 << w) - 1) << s for s, w in (SEGMENTS[segment], SEGMENTS[(segment + 1) % len(SEGMENTS)])]
    mask = np.array([sum(masks)], np.uint64).view(np.int64)[0].item()
    return F.struct(F.lit(segment).alias("segment"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits"))


def _keeps_budgets(diff: np.ndarray, segment: int, max_bits: int) -> np.ndarray:
    """Whether the run of segments starting at ``segment`` stays within its budget at every length."""
    ok, total = np.ones(diff.shape, bool), np.zeros(diff.shape, np.int64)
    for length in range(1, len(SEGMENTS) + 1):
        start, width = SEGMENTS[(segment + length - 1) % len(SEGMENTS)]
        total += np.bitwise_count((diff >> np.uint64(start)) & np.uint64((1 << width) - 1))
        ok &= total * len(SEGMENTS) <= length * max_bits
    return ok


def _bucket_links(max_bits: int):
    """Links that connect what is connected inside each small bucket (a forest, not all pairs)."""
    def each(batches):
        for b in batches:
            a_out, b_out = [], []
            for segment, fps in zip(b.column(0).to_pylist(), b.column(1)):
                own = fps.values.to_numpy(zero_copy_only=False).astype(np.int64)
                bits = own.view(np.uint64)
                diff = bits[:, None] ^ bits[None, :]
                near = _keeps_budgets(diff, segment, max_bits) & (np.bitwise_count(diff) <= max_bits)
                left = np.ones(len(own), bool)
                for root in range(len(own)):
                    if not left[root]:
                        continue
                    left[root], reach = False, [root]
                    while reach:
                        at = reach.pop()
                        new = np.flatnonzero(near[at] & left)
                        left[new] = False
                        reach += new.tolist()
                        a_out += [own[at]] * len(new)
                        b_out += own[new].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a_out, pa.int64()), pa.array(b_out, pa.int64())], ["a", "b"])

    return each


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs within ``max_bits``.

    ``fps``: one column ``fp`` of different fingerprints.  ``max_bits`` is at
    most 2, the largest distance for which the bucket keys are complete.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    posted = fps.select("fp", F.explode(F.array(*[_key(i) for i in range(len(SEGMENTS))])).alias("key"))
    sizes = posted.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    sizes = staged(sizes, "simhash_buckets")
    small = posted.join(sizes.filter(F.col("n") <= BUCKET), "key") \
        .groupBy("key").agg(F.collect_list("fp").alias("fps")).select("key.segment", "fps")
    near = map_batches(small, _bucket_links(max_bits), "a long, b long")
    crowded = posted.join(sizes.filter(F.col("n") > BUCKET), "key").select("fp").distinct()
    changes = [F.lit(0)] + [F.lit(np.array([1 << i], np.uint64).view(np.int64)[0].item()) for i in range(64)]
    spread = crowded.select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(c.cast("long")) for c in changes])).alias("at"))
    if max_bits == 2:
        star = spread.groupBy("at").agg(F.min("fp").alias("a"), F.collect_list("fp").alias("fps")) \
            .filter(F.size("fps") > 1).select("a", F.explode("fps").alias("b"))
    else:
        # One bit apart: the posting itself is a fingerprint; none apart: nothing to link.
        star = spread.join(crowded.withColumnRenamed("fp", "at"), "at", "left_semi") \
            .select(F.col("at").alias("a"), F.col("fp").alias("b")).filter(F.lit(max_bits == 1))
    return near.union(star.filter("a != b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    One row per row of ``docs``, which needs ``doc_id`` and ``text``; other
    columns are ignored.  ``component_id`` is the smallest document id
    reachable over links of at most ``max_bits`` differing bits.  A null or
    blank text has fingerprint 0 and links like any other.  A null id never
    names a component; it is returned if nothing else is reachable.
    """
    own = staged(fingerprints(docs, shingle), "simhash")
    groups = staged(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_groups")
    roots = components(links(groups.select("fp"), max_bits))
    rooted = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return own.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                        "component_id")


def run_near_duplicates(spark, folder):
    return near_duplicates(read(spark, folder, DOCUMENTS))
