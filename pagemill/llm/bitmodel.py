"""A byte-by-byte word model that mixes hashed-context bit predictors.

Words are spelled bit by bit, with a space at their end.  Several predictors
look at different contexts of a bit: the characters before it, or all of the
word so far, with or without the class of the document.  Each keeps counts of
zeros and ones in a hashed table.  Their opinions are added as log-odds, with weights chosen by a gate
(how long a context has been seen, and the place in the byte) and learned
online, one step per group of words.  A last table corrects the mixed
probability where it proves to be off.  What is learned from different words
adds up (``Lessons``), so any number of tasks can share them.
"""

from __future__ import annotations

import numpy as np

from .continuations import folded, unfolded

#: Characters of context of each predictor (0: the whole word so far), whether it also
#: looks at the document's class, and the bits of its table's size.
PREDICTORS = ((2, True, 19), (3, False, 20), (4, True, 21), (0, False, 21), (0, True, 22))
SPACE, END = b" ", b"\n"
GATES = 8 * (len(PREDICTORS) + 1)
#: Cells of the correction, over log-odds from -8 to 8.
CELLS = 33
#: How many bits' worth of evenly split evidence an unseen context starts with.
PRIOR = 0.4
#: Words spelled at a time.
WORDS = 4000
#: Words of a learning step, how firmly the first weights are held, and the bits' worth of trust in an uncorrected probability.
STEP, HOLD, TRUST = 4000, 100.0, 1000.0
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_STARTS = np.cumsum([0] + [1 << bits for _, _, bits in PREDICTORS])
SLOTS = int(_STARTS[-1])


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words in a row, and where each word starts; an empty word is the end of a text."""
    data = b"".join([w + SPACE if w else END for w in words])
    sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    return np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes


def slots(data: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Table places of every predictor (axis 0) for the eight bits (axis 2) of every character (axis 1).

    Each half of a character has its own group of 16 places, one for each way
    to get to a bit in it.
    """
    sizes = np.diff(starts, append=len(data))
    first, topic = np.repeat(starts, sizes), np.repeat(classes.astype(np.uint64) + np.uint64(1), sizes) * _MIX[1]
    place = np.arange(len(data)) - first
    code = data.astype(np.uint64) + np.uint64(1)
    high, low = data >> 4, data & 15
    halves = np.stack([np.zeros(len(data), np.uint64), high.astype(np.uint64) + np.uint64(1)], axis=1) * _MIX[2]
    node = np.stack([1 << np.arange(4) | half[:, None] >> (4 - np.arange(4)) for half in (high, low)], axis=1).astype(np.int32)
    power = np.cumprod(np.full(max(int(place.max(initial=0)) + 1, 8), _MIX[0]))
    out = np.empty((len(PREDICTORS), len(data), 8), np.int32)
    # A context is the sum of its characters, each times a power of an odd number that tells its place.
    for i, (length, by_class, size) in enumerate(PREDICTORS):
        if length:
            context = np.zeros(len(data), np.uint64)
            for back in range(1, length + 1):
                context[back:] += np.where(place[back:] >= back, code[:-back], 0) * power[back]
        else:
            total = np.cumsum(code * power[place])
            before = np.concatenate([np.zeros(1, np.uint64), total[:-1]])
            context = before - before[first] + place.astype(np.uint64)
        hashed = (context + topic if by_class else context)[:, None] * _MIX[0] + halves
        hashed = (hashed ^ hashed >> np.uint64(31)) * _MIX[1]
        group = (hashed >> np.uint64(68 - size)).astype(np.int32) * 16 + np.int32(_STARTS[i])
        out[i] = (group[:, :, None] + node).reshape(-1, 8)
    return out


def ones(data: np.ndarray) -> np.ndarray:
    return np.unpackbits(data[:, None], axis=1).astype(bool)


def tally(words: list[bytes], classes: np.ndarray, counts: np.ndarray, zero: np.ndarray, one: np.ndarray) -> None:
    """Adds ``counts`` occurrences of the words to the tables of zeros and ones."""
    for at in range(0, len(words), WORDS):
        data, starts = spelled(words[at:at + WORDS])
        weight = np.repeat(np.repeat(counts[at:at + WORDS].astype(np.float32), np.diff(starts, append=len(data))), 8)
        bit = ones(data).ravel()
        hits, misses = np.flatnonzero(bit), np.flatnonzero(~bit)
        for place in slots(data, starts, classes[at:at + WORDS]).reshape(len(PREDICTORS), -1):
            np.add.at(one, place.take(hits), weight.take(hits))
            np.add.at(zero, place.take(misses), weight.take(misses))


def _gates(seen: np.ndarray) -> np.ndarray:
    return seen.sum(axis=0) * 8 + np.arange(8)


def _cells(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of the correction below each log-odds, and how far it is on the way to the next."""
    at = (np.clip(mixed, -7.999, 7.999) + 8) * (CELLS - 1) / 16
    low = at.astype(np.int64)
    return low, at - low


class Lessons:
    """Mixing weights with the evidence behind them, and how mixed probabilities came true.

    ``sums`` of several lessons, added up, are the lessons of all their words.
    """

    def __init__(self):
        size = len(PREDICTORS)
        self.weights = np.full((GATES, size), 1 / size)
        self.evidence = np.tile(np.eye(size) * HOLD, (GATES, 1, 1))
        self.came = np.zeros((2, GATES, CELLS))

    def learn(self, words: list[bytes], classes: np.ndarray, counts: np.ndarray, zero: np.ndarray, one: np.ndarray) -> None:
        """Online pass over different training words, each of which weighs as much as it has occurrences.

        An occurrence is judged as if it had not been counted.  A step is as
        long as the evidence of its words is strong against all seen so far.
        """
        for at in range(0, len(words), STEP):
            data, starts = spelled(words[at:at + STEP])
            place, bit = slots(data, starts, classes[at:at + STEP]), ones(data)
            n1, n0 = one.take(place), zero.take(place)
            n1 -= bit
            n0 -= ~bit
            # Large counts are rounded, so taking one away may leave a little less than nothing.
            n1, n0 = np.maximum(n1, 0, out=n1), np.maximum(n0, 0, out=n0)
            gate = _gates(n0 + n1 > 0)
            n1 += np.float32(PRIOR)
            n0 += np.float32(PRIOR)
            odds = np.ascontiguousarray(np.log(np.divide(n1, n0, out=n1), out=n1).transpose(2, 0, 1))
            times = np.repeat(counts[at:at + STEP].astype(float), np.diff(starts, append=len(data)))
            for g in np.unique(gate):
                own = np.flatnonzero(gate[:, g % 8] == g)
                x, n, hit = odds[g % 8].take(own, axis=1).astype(float), times.take(own), bit[:, g % 8].take(own)
                mixed = self.weights[g] @ x
                low, part = _cells(mixed)
                cell, high = low + hit * CELLS, n * part
                self.came[:, g] += (np.bincount(cell, n - high, 2 * CELLS) + np.bincount(cell + 1, high, 2 * CELLS)).reshape(2, CELLS)
                chance = 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
                self.evidence[g] += x * (n * chance * (1 - chance)) @ x.T
                self.weights[g] += np.linalg.solve(self.evidence[g], x @ (n * (hit - chance)))

    def sums(self) -> np.ndarray:
        return np.concatenate([self.evidence.ravel(), np.einsum("gij,gj->gi", self.evidence, self.weights).ravel(), self.came.ravel()])


class BitModel:
    """Frozen tables with the mixing weights and the correction that ``sums`` of lessons tell."""

    def __init__(self, zero: np.ndarray, one: np.ndarray, sums: np.ndarray | None = None):
        odds = np.log((one + PRIOR) / (zero + PRIOR)).astype(np.float32)
        # Only places never seen have odds of exactly 0.
        self.odds = np.where((odds == 0) & (zero + one > 0), np.float32(1e-9), odds)
        size = len(PREDICTORS)
        evidence, weighted, came = np.split(Lessons().sums() if sums is None else sums, np.cumsum([GATES * size * size, GATES * size]))
        self.weights = np.linalg.solve(evidence.reshape(GATES, size, size), weighted.reshape(GATES, size, 1))[:, :, 0]
        chance = 1 / (1 + np.exp(-np.linspace(-8, 8, CELLS)))
        zeros, hits = came.reshape(2, GATES, CELLS)
        self.correction = np.log((hits + TRUST * chance) / (zeros + TRUST * (1 - chance)))

    def __getstate__(self):
        return {**self.__dict__, "odds": folded(self.odds)}

    def __setstate__(self, state):
        self.__dict__.update(state, odds=unfolded(state["odds"], SLOTS))

    def log10(self, words: list[bytes], classes: np.ndarray) -> np.ndarray:
        """Log10 probability of each word."""
        out, correction = [], self.correction.ravel()
        for at in range(0, len(words), WORDS):
            data, starts = spelled(words[at:at + WORDS])
            odds = self.odds.take(slots(data, starts, classes[at:at + WORDS]))
            gate = _gates(odds != 0)
            low, part = _cells(sum(o * w.take(gate) for o, w in zip(odds, np.ascontiguousarray(self.weights.T))))
            low += gate * CELLS
            final = correction.take(low) * (1 - part) + correction.take(low + 1) * part
            cost = np.logaddexp(0, np.where(ones(data), -final, final)).sum(axis=1)
            out.append(-np.add.reduceat(cost, starts) / np.log(10))
        return np.concatenate(out) if out else np.zeros(0)
