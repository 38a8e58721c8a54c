"""Does a text go on as other texts did after the same two words?

Before a word is spelled, one bit says whether it is the word that most often
followed the two words before it in training.  The counts behind the guess are
its bit history: how often it came true and how often it failed.  How far to
trust each history, after how many right guesses in a row, is learned from all
training tokens.  Training texts are
judged as if the occurrence at hand had not been counted.

Contexts are spread over buckets by their hash, and the number of buckets
follows the number of tokens.  Every dictionary of the corpus sends each
different pair of context and next word once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_batches

#: Tokens whose contexts share a bucket.
BUCKET_TOKENS = 1_000_000
#: Items of a long array that are packed together.
PIECE = 1 << 18
#: Tokens of a dictionary whose contexts are worked out at a time.
BLOCK_TOKENS = 250_000
#: Counts from which the next level of a history starts.
LEVELS = np.array([1, 2, 3, 5, 9, 17, 65])
#: A history is the level of its successes times ``WIDTH`` plus that of its failures; 0 makes no guess.
WIDTH = len(LEVELS) + 1
HISTORIES = WIDTH * WIDTH
#: Right guesses in a row that are told apart, and the kinds of outcomes this gives.
RUN = 3
KINDS = (RUN + 1) * 2 * HISTORIES
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NEXT = np.uint64(0xFFFF)


def pack(values: np.ndarray) -> bytes:
    """Compressed integers, bytes of equal weight side by side."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.decompress(data, count * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, count).T).view(kind).ravel()


def folded(table: np.ndarray) -> list[bytes]:
    """A long array in packed pieces, to be sent to many tasks."""
    return [pack(table[at:at + PIECE]) for at in range(0, len(table), PIECE)]


def unfolded(pieces: list[bytes], size: int, kind: type = np.float32) -> np.ndarray:
    table = np.empty(size, kind)
    for at, piece in zip(range(0, size, PIECE), pieces):
        table[at:at + PIECE] = unpack(piece, min(PIECE, size - at), kind)
    return table


def width(tokens: int) -> int:
    """Bits that tell the contexts of so many tokens apart but for one in ten thousand."""
    return min(48, max(1, tokens).bit_length() + 13)


def blocks(sizes: np.ndarray, tokens: int = BLOCK_TOKENS):
    """Slices of documents with about ``tokens`` tokens or one long document, and the slices of their tokens."""
    ends = np.cumsum(sizes)
    cuts = np.append(np.flatnonzero(np.diff((ends - sizes) // tokens, prepend=-1)), len(sizes))
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield slice(start, end), slice(int(ends[start] - sizes[start]), int(ends[end - 1]))


def pairs(tokens: np.ndarray, sizes: np.ndarray, bits: int) -> np.ndarray:
    """For each token ``bits`` bits for the two words before it in its document, then 16 for itself.

    ``tokens``: 32-bit hashes of the words of all documents in a row; ``sizes``: tokens of each document.
    """
    word = (tokens.astype(np.int64).view(np.uint64) + np.uint64(1)) * _MIX[0]
    word ^= word >> np.uint64(32)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context = np.zeros(len(word), np.uint64)
    for back in (2, 1):
        before = np.zeros(len(word), np.uint64)
        before[back:] = np.where(place[back:] >= back, word[:-back], 0)
        context = (context + before) * _MIX[1]
        context ^= context >> np.uint64(29)
    return context >> np.uint64(64 - bits) << np.uint64(16) | word & _NEXT


def _sent(bits: int, context: int):
    """The different pairs of each dictionary by bucket, with their counts in training."""
    def each(batches):
        for b in batches:
            for r in b.to_pylist():
                sizes = np.array(r["sizes"])
                codes = unpack(r["codes"], int(sizes.sum()), np.int32)
                train = np.repeat(~np.array(r["outs"]), sizes)
                hashes = np.array(r["hashes"], np.int32)
                own, place = np.unique(np.concatenate([pairs(hashes[codes[t]], sizes[d], context) for d, t in blocks(sizes)]), return_inverse=True)
                counts = np.bincount(place[train], minlength=len(own)).astype(np.uint32)
                bucket = (own >> np.uint64(context + 16 - bits)).astype(np.int64)
                cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(own))
                for start, end in zip(cuts[:-1], cuts[1:]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r["chunk"]]), pa.array([int(bucket[start])], pa.int32()), pa.array([int(end - start)], pa.int32()),
                         pa.array([pack(np.diff(own[start:end], prepend=np.uint64(0)))]), pa.array([pack(counts[start:end])])],
                        ["chunk", "bucket", "size", "pairs", "counts"])

    return each


def histories(pair: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is guessed where each pair occurs: its history times 2, plus 1 if the guess is right.

    ``pair`` is sorted without repeats; ``count``: occurrences in training.  The
    first result leaves one occurrence of the pair out, the second none.
    """
    context = pair >> np.uint64(16)
    starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])[:len(pair)])
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pair)))
    total = np.add.reduceat(count, starts)[group]
    # The commonest next word of each context, the first of equals, and the one after it.
    order = np.lexsort((-count, group))
    best = order[starts]
    second = order[np.minimum(starts + 1, len(pair) - 1)]
    has_second = np.diff(starts, append=len(pair)) > 1
    right = best[group] == np.arange(len(pair))
    most = count[best][group]
    other = np.where(has_second, count[second], 0)[group]
    left = most - 1
    stays = right & ((left > other) | (left == other) & (~has_second[group] | (best[group] < second[group])))

    def coded(won, all_, hit):
        known = won > 0
        level = np.searchsorted(LEVELS, won, "right") * WIDTH + np.searchsorted(LEVELS, np.maximum(all_ - won, 0), "right")
        return np.where(known, level * 2 + hit, 0).astype(np.uint8)

    without = coded(np.where(right, np.where(stays, left, other), most), total - 1, stays)
    return without, coded(most, total, right)


def _judged(table: pa.Table) -> pa.Table:
    """Histories for every row of a bucket, in the order of its pairs."""
    rows = table.to_pylist()
    own = [np.cumsum(unpack(r["pairs"], r["size"], np.uint64)) for r in rows]
    counts = np.concatenate([unpack(r["counts"], r["size"], np.uint32) for r in rows]).astype(np.int64)
    pair, place = np.unique(np.concatenate(own), return_inverse=True)
    without, full = histories(pair, np.bincount(place, counts, len(pair)).astype(np.int64))
    ends = np.cumsum([len(p) for p in own])
    parts = [place[e - len(p):e] for e, p in zip(ends, own)]
    return pa.table([table["chunk"], table["bucket"], table["size"], pa.array([pack(without[p]) for p in parts], pa.binary()),
                     pa.array([pack(full[p]) for p in parts], pa.binary())], ["chunk", "bucket", "size", "without", "full"])


def continuations(numbered: DataFrame, tokens: int) -> DataFrame:
    """Histories of all pairs by dictionary and bucket: ``chunk``, ``bucket``, ``size``, ``without``, ``full``.

    ``numbered`` has a row per dictionary: ``chunk``, ``outs`` and ``sizes`` of
    its documents, packed ``codes`` of their tokens, and ``hashes`` of its words.
    """
    bits = max(0, math.ceil(math.log2(max(1, tokens) / BUCKET_TOKENS)))
    sent = map_batches(numbered.select("chunk", "outs", "sizes", "codes", "hashes"), _sent(bits, width(tokens)),
                       "chunk long, bucket int, size int, pairs binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(_judged, "chunk long, bucket int, size int, without binary, full binary")


def outcomes(history: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each document, how often each kind of guess came out each way: kinds, and their numbers.

    ``history``: what ``histories`` gives for every token.  The kind also tells
    how many of the last three guesses in a row were right: copied passages
    go on longer than chance.  An even kind is a wrong guess, the next one a right one.
    """
    hit, place = history & 1 == 1, np.arange(len(history)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    run, going = np.zeros(len(history), np.int64), np.ones(len(history), bool)
    for back in range(1, RUN + 1):
        going[:back] = False
        going[back:] &= hit[:-back] & (place[back:] >= back)
        run += going
    document = np.repeat(np.arange(len(sizes)), sizes)
    found, times = np.unique((document * KINDS + run * 2 * HISTORIES + history)[history > 0], return_counts=True)
    cuts = np.searchsorted(found, np.arange(1, len(sizes)) * KINDS)
    return np.split(found % KINDS, cuts), np.split(times, cuts)


def learned(sums: DataFrame) -> np.ndarray:
    """Log10 probability of each kind of outcome, from all training documents of ``sums`` (``kinds``, ``times``)."""
    seen = np.zeros(KINDS)
    each = sums.filter("NOT held_out").select(F.explode(F.arrays_zip("kinds", "times")).alias("k"))
    for kind, n in each.groupBy("k.kinds").agg(F.sum("k.times")).collect():
        seen[kind] = n
    pairs_of = seen.reshape(-1, 2) + 0.4
    return np.log10(pairs_of / pairs_of.sum(axis=1, keepdims=True)).ravel()
