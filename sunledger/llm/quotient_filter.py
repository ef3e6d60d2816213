"""Counting quotient filters over packed word ids: exact counts of phrases in little space.

A phrase is one number made of its words' ids.  An invertible permutation
spreads these numbers evenly.  The leading bits of the result, the quotient,
name a run; the run keeps the remaining bits of its members in order, each
with a counter.  Nothing is lost: quotient and remainder give the phrase back.
Filters of several parts of a corpus merge run by run.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MOST_ID_BITS = 31
FULL = 255


class Packing(NamedTuple):
    """How phrases of two to four words become numbers of two equal halves."""

    words: int
    id_bits: int
    quotient_bits: int

    @property
    def half_bits(self) -> int:
        return (self.words * self.id_bits + 1) // 2

    @property
    def rest_bits(self) -> int:
        """Bits of the first half that the quotient leaves."""
        return self.half_bits - self.quotient_bits

    def _mixed(self, half: np.ndarray, factor: int) -> np.ndarray:
        """Bits that depend on all of ``half``, as many as half a number has."""
        mixed = half * np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        return mixed >> np.uint64(64 - self.half_bits)

    def permuted(self, ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of the permuted numbers of phrases, given by the ids of their first words, second words and so on."""
        width, shared = np.uint64(self.id_bits), np.uint64(self.half_bits - self.id_bits)
        first, *middle, last = (x.astype(np.uint64) for x in ids)
        if len(middle) == 1:  # the halves share the middle word
            low = width - shared
            a, b = first << shared | middle[0] >> low, (middle[0] & _ones(low)) << width | last
        elif middle:
            a, b = first << width | middle[0], middle[1] << width | last
        else:
            a, b = first, last
        for factor in FACTORS:  # each step changes one half by the other alone, so it can be undone
            a, b = b, a ^ self._mixed(b, factor)
        return a, b

    def restored(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The phrases behind permuted numbers, a row of ids each."""
        for factor in reversed(FACTORS):
            a, b = b ^ self._mixed(a, factor), a
        width, shared = np.uint64(self.id_bits), np.uint64(self.half_bits - self.id_bits)
        if self.words == 2:
            ids = a, b
        elif self.words == 3:
            low = width - shared
            ids = a >> shared, (a & _ones(shared)) << low | b >> width, b & _ones(width)
        else:
            ids = a >> width, a & _ones(width), b >> width, b & _ones(width)
        return np.stack(ids, axis=1).astype(np.int64)


def _ones(bits: np.uint64) -> np.uint64:
    return (np.uint64(1) << bits) - np.uint64(1)


# Odd numbers that mix the bits of a half.
FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)


class Run(NamedTuple):
    """The members of one quotient: their remainders in order, and a byte for each one's count.

    All first bytes of the remainders stand together, then all second bytes
    and so on, which lets Spark's compression shrink the ordered ones.  A count
    of 255 or more stands in ``large``.
    """

    words: int
    quotient: int
    remainders: bytes
    counters: bytes
    large: bytes


def counted(a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in order, with the sums of their counts."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[:len(a)])
    return a[first], b[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def byte_columns(values: np.ndarray, bits: int) -> np.ndarray:
    """The bytes that numbers of so many bits take, a row for each place."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :(bits + 7) // 8].T


def from_byte_columns(columns: np.ndarray) -> np.ndarray:
    full = np.zeros((columns.shape[1], 8), np.uint8)
    full[:, :len(columns)] = columns.T
    return full.view("<u8").ravel()


def runs(packing: Packing, a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> list[Run]:
    """The filter of distinct numbers in order and their counts, run by run."""
    quotient = a >> np.uint64(packing.rest_bits)
    rest = a & _ones(np.uint64(packing.rest_bits))
    remainders = np.vstack((byte_columns(rest, packing.rest_bits), byte_columns(b, packing.half_bits)))
    counters = np.minimum(counts, FULL).astype(np.uint8)
    starts = np.flatnonzero(np.concatenate(([True], quotient[1:] != quotient[:-1]))[:len(a)])
    found = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(a)]):
        own = slice(start, end)
        large = counts[own][counters[own] == FULL].astype("<i8")
        found.append(Run(packing.words, int(quotient[start]), remainders[:, own].tobytes(), counters[own].tobytes(), large.tobytes()))
    return found


def merged(packing: Packing, parts: Sequence[Run]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The members of runs as numbers in order, with their counts over all parts."""
    wide = (packing.rest_bits + 7) // 8
    columns = np.hstack([np.frombuffer(p.remainders, np.uint8).reshape(-1, len(p.counters)) for p in parts])
    counts = np.frombuffer(b"".join(p.counters for p in parts), np.uint8).astype(np.int64)
    counts[counts == FULL] = np.frombuffer(b"".join(p.large for p in parts), "<i8")
    quotient = np.repeat(np.array([p.quotient for p in parts], np.uint64), [len(p.counters) for p in parts])
    a = quotient << np.uint64(packing.rest_bits) | from_byte_columns(columns[:wide])
    return counted(a, from_byte_columns(columns[wide:]), counts)
