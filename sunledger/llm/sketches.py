"""Document fingerprints that merge and compare without the texts.

A fingerprint is a bottom-k sketch: the least ``k`` hashes of the distinct
shingles, runs of five words, of a text.  It tells how alike two texts are, how
much of one lies in the other and how many shingles a text has.  The sketch of
several parts is the sketch of their sketches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

SIZE = 128
SHINGLE_WORDS = 5
HASH_BITS = 48
BLANKS = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: Column, k: int = SIZE) -> Column:
    """The sketch of a text: at most ``k`` hashes in ascending order.

    ASCII white space separates words, and case does not count.  A text of
    fewer than five words has one shingle, all its words.  A text without
    words, such as a null one, has an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BLANKS), "")

    def shingles(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS),
                           lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(SHINGLE_WORDS))))
        return F.when(F.size(hashes) >= SHINGLE_WORDS, runs).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(
            F.array().cast("array<bigint>"))

    hashes = _let(F.transform(words, lambda word: F.xxhash64(word)), shingles)
    return least(F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS)), k)


def least(hashes: Column, k: int = SIZE) -> Column:
    """The least ``k`` distinct hashes in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _both_known(a: Column, b: Column, k: int, body: Callable[[Column, Column], Column]) -> Column:
    """body of the parts of both sketches below the hash up to which each is complete."""
    ends = [F.when(F.size(s) < k, F.lit(1 << HASH_BITS)).otherwise(F.get(s, F.lit(k - 1))) for s in (a, b)]
    return _let(F.least(*ends), lambda end: body(F.filter(a, lambda h: h <= end), F.filter(b, lambda h: h <= end)))


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """The share of the shingles of either text that both have, from 0 to 1.

    Exact where both texts have fewer than ``k`` shingles, else an estimate
    from at least ``k`` of them.  Two texts without words are alike.
    """
    return _both_known(a, b, k, lambda x, y: F.coalesce(
        F.try_divide(F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))), F.lit(1.0)))


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """The share of the first text's shingles that the second one has too; 1 for a text without words.

    Null where the first text is so much shorter that its sketch and the
    second one's have no range of hashes in common.
    """
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(_both_known(a, b, k, lambda x, y: F.try_divide(
        F.size(F.array_intersect(x, y)), F.size(x))))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """The number of distinct shingles behind a sketch, exact below ``k``."""
    spread = F.round((k - 1) * F.lit(2.0**HASH_BITS) / F.get(a, F.lit(k - 1)))
    return F.when(F.size(a) < k, F.size(a)).otherwise(spread).cast("long")


def sketch_text(a: Column) -> Column:
    """A sketch as hexadecimal digits, twelve for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), ""))


def merged_sketches(parts: DataFrame, by: Sequence[str], column: str = "sketch", k: int = SIZE) -> DataFrame:
    """One sketch for each group of rows, as if their texts' shingles were one set.

    Returns the columns ``by`` and ``column``.  Tasks drop repeated hashes and
    all but a group's least ``k`` before the exchange, so a group may hold any
    number of rows.  Null keys form a group, and null sketches add nothing.
    """
    hashes = parts.select(*by, F.explode_outer(column).alias("_hash")).distinct()
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.asc_nulls_last("_hash")))
    return (hashes.withColumn("_place", place).filter(F.col("_place") <= k)
            .groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column)))
