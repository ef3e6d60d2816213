"""Splitting a corpus into shards of equal size by a histogram sort."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

from sunledger.llm.storage import stored

KEY_DIGITS = 32
CELL_DIGITS = 3
AFTER_ALL = "G"  # sorts after every hexadecimal digit


def document_size() -> Column:
    """Bytes that a document takes: its text in UTF-8 and eight for its id."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")


def sort_key() -> Column:
    """32 hexadecimal digits: equal texts lie side by side, in an order of their ids' hashes.

    Hashes spread evenly over the keys, so the first probes are already close.
    """
    return F.concat(*(F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in ("text", "doc_id")))


def find_splitters(sizes: DataFrame, parts: int, total: int, tolerance: float) -> list[str]:
    """Keys that split ``sizes`` (key, size) into ``parts`` ranges of nearly equal bytes.

    Every pass counts the exact bytes below all probes, the first digits that
    keys can have.  A boundary is settled once a probe lies within
    ``tolerance`` bytes of its target or keys cannot be told apart further;
    for the others the next pass looks one or two digits deeper, into the
    probes' cells that hold their targets alone.
    """
    targets = {total * i / parts: None for i in range(1, parts)}
    cells = {"": 0}  # the cells looked into, and the bytes before each
    digits = CELL_DIGITS
    while cells and targets:
        known = next(len(c) for c in cells)
        rows = sizes.filter(F.substring("key", 1, known).isin(list(cells))) if known else sizes
        found = (rows.groupBy(F.substring("key", 1, digits).alias("probe"))
                 .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())  # at most 4096, or 256 a boundary
        inside: dict[str, list] = {}
        for probe, size, n in sorted(found):
            inside.setdefault(probe[:known], []).append((probe, size, n))
        deeper = {}
        for cell, probes in inside.items():
            ends = list(accumulate((size for _, size, _ in probes), initial=cells[cell]))
            for target in [t for t, key in targets.items() if key is None and ends[0] <= t < ends[-1]]:
                at = bisect_right(ends, target) - 1
                probe, _, n = probes[at]
                below, above = target - ends[at], ends[at + 1] - target
                if min(below, above) <= tolerance or n == 1 or digits == KEY_DIGITS:
                    targets[target] = probe if below <= above else _next(probe)
                else:
                    deeper[probe] = ends[at]
        cells = deeper
        digits = min(KEY_DIGITS, digits + (2 if len(cells) <= 256 else 1))
    return [key or AFTER_ALL for key in targets.values()]


def _next(probe: str) -> str:
    after = f"{int(probe, 16) + 1:0{len(probe)}X}"
    return after if len(after) == len(probe) else AFTER_ALL


def shard_by_bytes(docs: DataFrame, shards: int, *, part_bytes: int = 256 << 20, tolerance: float = 0.001) -> DataFrame:
    """Sort documents into shards of nearly equal bytes, moving each document once.

    A shard is one partition or, beyond ``part_bytes``, several, so no task
    grows with the corpus.  Sizes differ by ``tolerance`` of a shard, or by
    the document at the boundary where that is larger.  Copies of a text stay
    together unless a boundary must go through them.

    Returns ``docs`` with ``shard`` (from 0) and ``slot``, the place in the
    shard (from 0, without gaps); columns of these names are replaced.  A null
    text counts as empty.  Rows equal in text and id cannot be parted.
    """
    spark = docs.sparkSession
    sizes = stored(docs.select(sort_key().alias("key"), document_size().alias("size")), "shard-keys")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = shards * max(1, ceil(total / shards / part_bytes))
    splitters = sorted(find_splitters(sizes, parts, total, tolerance * total / shards))

    # For each possible start of a key: the parts before it and the splitters within; 4096 rows in all.
    within: dict[str, list[str]] = {f"{i:0{CELL_DIGITS}X}": [] for i in range(16**CELL_DIGITS)}
    for key in splitters:
        if key != AFTER_ALL:
            within[key[:CELL_DIGITS]].append(key)
    first = accumulate((len(keys) for keys in within.values()), initial=0)
    cells = spark.createDataFrame([(c, keys, n) for (c, keys), n in zip(within.items(), first)],
                                  "_cell string, _splitters array<string>, _before int")

    def with_part(df: DataFrame) -> DataFrame:
        df = df.withColumn("_cell", F.substring("_key", 1, CELL_DIGITS)).join(F.broadcast(cells), "_cell")
        below = F.size(F.filter("_splitters", lambda splitter: splitter <= F.col("_key")))
        return df.withColumn("_part", F.col("_before") + below).drop("_cell", "_splitters", "_before")

    counts = dict(map(tuple, with_part(sizes.select(F.col("key").alias("_key"))).groupBy("_part").count().collect()))
    starts, per_shard = [], parts // shards
    for part in range(parts):
        starts.append((part, part // per_shard, 0 if part % per_shard == 0 else starts[-1][2] + counts.get(part - 1, 0)))
    places = spark.createDataFrame(starts, "_part int, shard int, _start long")

    moved = with_part(docs.drop("shard", "slot").withColumn("_key", sort_key()))
    ordered = moved.repartitionById(parts, F.col("_part")).sortWithinPartitions("_key")
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("slot", in_part).join(F.broadcast(places), "_part")
            .withColumn("slot", F.col("slot") + F.col("_start")).drop("_part", "_key", "_start"))
