"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from sunledger.llm.components import connected_components
from sunledger.llm.storage import stored

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit integer.

    Words are separated by ASCII white space, and A to Z count as a to z.  A
    text of fewer words than a shingle has one shingle, all its words; a text
    without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends))[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[shingle_words - 1:] - 1).tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each document's id and its fingerprint as a signed 64-bit integer."""
    def read(batches):
        for batch in batches:
            doc_id, texts = batch.columns
            marks = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(marks.view(np.int64))], ["doc_id", "mark"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(read, "doc_id long, mark long")


def block_masks(distance: int, n_marks: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under one of them.

    Of b blocks at most ``distance`` differ, so b - distance agree; there is a
    mask for each choice of these.  More blocks give longer keys and more of
    them.  b is the least that leaves fewer than eight chance meetings for
    each of ``n_marks`` fingerprints.
    """
    for blocks in range(distance + 1, BITS + 1):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in pairwise(edges)]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
        if sum(n_marks / 2 ** m.bit_count() for m in masks) < 8:
            break
    return masks


def _near_in_blocks(distance: int, crowd: int):
    """Compares the fingerprints of each block, which arrive sorted by block.

    Gives pairs within the distance.  A block of more than ``crowd``
    fingerprints is not compared: each of these is given alone instead.
    """
    def compare(batches):
        held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        crowded = None
        for batch in batches:
            held = tuple(np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns))
            while len(held[0]):
                table, block, mark = held
                if crowded == (table[0], block[0]):
                    same = (table == table[0]) & (block == block[0])
                    yield _links(mark[same])
                    held = tuple(h[~same] for h in held)
                    continue
                last = (table == table[-1]) & (block == block[-1])
                yield from blocks(*(h[~last] for h in held))
                held = tuple(h[last] for h in held)
                if len(held[0]) <= crowd:
                    break
                crowded = held[0][0], held[1][0]
        yield from blocks(*held)

    def blocks(table, block, mark):
        if not len(mark):
            return
        starts = np.flatnonzero(np.concatenate(([True], (table[1:] != table[:-1]) | (block[1:] != block[:-1]))))
        sizes = np.diff(np.append(starts, len(mark)))
        group = np.repeat(np.arange(len(starts)), sizes)
        full = np.repeat(sizes > crowd, sizes)
        yield _links(mark[full])
        group, mark = group[~full], mark[~full]
        for step in range(1, int(min(sizes.max(), crowd))):
            near = (group[step:] == group[:-step]) & (np.bitwise_count((mark[step:] ^ mark[:-step]).view(np.uint64)) <= distance)
            yield _links(mark[step:][near], mark[:-step][near])

    return compare


def _links(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
    other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
    return pa.RecordBatch.from_arrays([pa.array(a), other], ["a", "b"])


def _neighbours_by_point(batches):
    """Links fingerprints that meet in a point; rows arrive sorted by point."""
    point = mark = None
    for batch in batches:
        points, marks = (c.to_numpy() for c in batch.columns)
        if not len(points):
            continue
        if point is not None:
            points, marks = np.append(point, points), np.append(mark, marks)
        point, mark = points[-1], marks[-1]
        met = points[1:] == points[:-1]
        pairs = np.unique(np.stack((marks[1:][met], marks[:-1][met])), axis=1)
        yield _links(pairs[0], pairs[1])


def near_links(marks: DataFrame, distance: int, crowd: int = 128) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``marks`` has distinct fingerprints in ``mark``.  They meet in blocks that
    close pairs share and are then compared bit by bit.  Where more than
    ``crowd`` share a block, as versions of one text do, comparing all pairs
    would grow with the square of their number.  Those fingerprints each visit
    all points within half the distance instead: two of them are within the
    whole distance exactly when they meet in a point.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = block_masks(distance, marks.count())
    keys = F.posexplode(F.array(*(F.col("mark").bitwiseAND(F.lit(_signed(m))) for m in masks)))
    blocks = marks.select(keys.alias("table", "block"), "mark").select(F.col("table").cast("long"), "block", "mark")
    compared = stored(blocks.repartition("table", "block").sortWithinPartitions("table", "block")
                      .mapInArrow(_near_in_blocks(distance, crowd), "a long, b long"), "simhash-blocks")
    flips = [_signed(sum(1 << i for i in bits)) for n in range(distance // 2 + 1) for bits in combinations(range(BITS), n)]
    crowds = compared.filter("b is null").select("a").distinct()
    points = crowds.select(F.explode(F.array(*map(F.lit, flips))).alias("flip"), "a").select(F.expr("a ^ flip").alias("point"), "a")
    met = (points.repartition("point").sortWithinPartitions("point", "a")
           .mapInArrow(_neighbours_by_point, "a long, b long"))
    return compared.filter("b is not null").unionByName(met)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group.  Texts without words,
    null ones included, share the fingerprint 0 and so a group.  Repeated rows
    are returned as often as they come; a row of null doc_id gets its group's
    id, which is null only if all ids of the group are.  Columns besides
    ``doc_id`` and ``text`` are left out.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    marks = stored(found.groupBy("mark").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    stars = connected_components(near_links(marks.select("mark"), distance))
    rooted = marks.join(stars.withColumnRenamed("node", "mark"), "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(first, "root").select("mark", "component_id"), "fingerprint-groups")
    return found.join(groups, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
