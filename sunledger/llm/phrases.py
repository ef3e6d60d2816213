"""Phrases whose words stand together more often than they stand apart."""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sunledger.llm.quotient_filter import MOST_ID_BITS, Packing, Run, byte_columns, counted, from_byte_columns, merged, runs
from sunledger.llm.storage import stored

LONGEST = 4
END = b"."
# Marks and line breaks end a piece of text; a tab is a blank.
MARKS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"." * 9 + b" ")
CHUNK_BYTES = 8 << 20
RUN_PHRASES = 1 << 20
NUMBER_BITS = 32
RUN_TYPES = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
CHUNKS = "chunk string, tokens binary, words array<struct<lang string, word string, n bigint>>"


class _Numbers(dict):
    """Numbers the words of one language in a chunk as they appear; 0 ends a piece."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({END: 0})
        self._lang, self._words = lang, words

    def __missing__(self, word: bytes) -> int:
        self._words.append((self._lang, word))
        self[word] = number = len(self._words)
        return number


def numbered_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut the texts of ``docs`` (lang, text) into chunks of numbered words, whole texts each.

    ``tokens`` are numbers of four bytes, all first bytes before all second
    ones; 0 ends a piece, and number i is word i - 1 of ``words``, which tells
    how often it occurs in the chunk.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, words, numbers, size = array("i"), [], {}, 0

        def chunk() -> pa.RecordBatch:
            numbers = np.frombuffer(tokens, np.int32)
            times = np.bincount(numbers, minlength=len(words) + 1)[1:]
            langs, texts = zip(*words) if words else ((), ())
            listed = pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], ["lang", "word", "n"])
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), pa.array([byte_columns(numbers, NUMBER_BITS).tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), listed)],
                ["chunk", "tokens", "words"])

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                if lang not in numbers:
                    numbers[lang] = _Numbers(lang, words)
                found = text.lower().translate(MARKS).replace(END, b" . ").split()
                tokens.extend(map(numbers[lang].__getitem__, found))
                tokens.append(0)
                size += len(text)
                if size >= chunk_bytes:
                    yield chunk()
                    tokens, words, numbers, size = array("i"), [], {}, 0
        if size:
            yield chunk()

    return stored(docs.select("lang", F.col("text").cast("binary")).mapInArrow(read, CHUNKS), "word-chunks")


def with_ids(words: DataFrame) -> DataFrame:
    """Number the rows from 1 on without gaps, in ``id``."""
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = stored(words.select("*", F.spark_partition_id().alias("part"), in_part.alias("at")), "vocabulary")
    starts, before = [], 1
    for part, n in sorted(map(tuple, placed.groupBy("part").count().collect())):  # a row a partition
        starts.append((part, before))
        before += n
    found = placed.sparkSession.createDataFrame(starts, "part int, start long")
    return placed.join(F.broadcast(found), "part").select(*words.columns, (F.col("start") + F.col("at")).alias("id"))


def frequent_phrases(chunks: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """Count all runs of two to four vocabulary words inside the pieces of the chunks.

    Each chunk's counts form a quotient filter, whose runs then merge across
    chunks.  Returns the word ids of phrases found ``least`` times or more in
    ``ids``, and their number in ``n``.  Words outside of the vocabulary end a
    piece, so it must hold every word that occurs ``least`` times.
    """
    size, n_words = vocabulary.agg(F.count("*"), F.sum("n")).first()
    id_bits = max(8, int(size).bit_length())
    if id_bits > MOST_ID_BITS:
        raise ValueError(f"the vocabulary has more than {1 << MOST_ID_BITS} words; raise the least count")
    quotient_bits = min(id_bits - 1, int((n_words or 0) // RUN_PHRASES).bit_length())
    packings = {n: Packing(n, id_bits, quotient_bits) for n in range(2, LONGEST + 1)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, known in zip(batch["tokens"], batch["known"]):
                numbers = from_byte_columns(np.frombuffer(tokens.as_buffer(), np.uint8).reshape(NUMBER_BITS // 8, -1))
                ids = np.zeros(int(numbers.max()) + 1, np.uint32)
                ids[known.values.field("number").to_numpy()] = known.values.field("id").to_numpy()
                ids = ids[numbers]
                for packing in packings.values():
                    a, b = packing.permuted(_phrases(ids, packing.words))
                    found = runs(packing, *counted(a, b, np.ones(len(a), np.int64)))
                    columns = zip(*found) if found else ((),) * len(RUN_TYPES)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RUN_TYPES)], list(Run._fields))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Run] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:2] != held[-1][:2]:
                    yield frequent(held)
                    held = []
                held.append(Run(*row))
        if held:
            yield frequent(held)

    def frequent(parts: list[Run]) -> pa.RecordBatch:
        packing = packings[parts[0].words]
        a, b, n = merged(packing, parts)
        enough = n >= least
        ids = packing.restored(a[enough], b[enough])
        offsets = np.arange(0, ids.size + 1, packing.words, np.int32)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.ravel())), pa.array(n[enough])], ["ids", "n"])

    listed = chunks.select("chunk", F.posexplode("words").alias("at", "entry")).select("chunk", (F.col("at") + 1).alias("number"), "entry.lang", "entry.word")
    known = listed.join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.struct("number", "id")).alias("known"))  # at most the words of one chunk
    filters = chunks.select("chunk", "tokens").join(known, "chunk").select("tokens", "known").mapInArrow(
        count, "words int, quotient long, remainders binary, counters binary, large binary")
    return stored(filters.repartition("words", "quotient").sortWithinPartitions("words", "quotient").mapInArrow(merge, "ids array<long>, n long"), "phrases")


def _phrases(ids: np.ndarray, words: int) -> list[np.ndarray]:
    """The first, second and further ids of all runs of so many ids without a 0 among them."""
    places = [ids[i: max(0, len(ids) - words + 1) + i] for i in range(words)]
    whole = np.logical_and.reduce([x > 0 for x in places])
    return [x[whole] for x in places]


def _inner(ids: Column) -> Column:
    """All phrases of two words or more within a longer one."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(ids) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(ids) - n + 1), lambda i: F.slice(ids, i, n))))


def collocations(docs: DataFrame, *, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    ``docs`` has ``lang`` and ``text``.  A to Z count as a to z, blanks and
    tabs separate words, and marks or line breaks end a piece, which no phrase
    crosses.  A phrase found ``least`` times or more scores by its weakest cut:
    twice its count over the counts of both parts, in millionths, rounded down.
    Phrases of which ``covered`` percent or more stand in one longer phrase go.

    Returns ``lang``, ``rank`` (up to ``top``), ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of the weakest cut's parts, the language's number of
    words ``n``, and ``score``.  All counts are exact.  Null texts are empty,
    a null lang is ``und``, repeated rows count each time, and further columns
    are left out.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = numbered_chunks(texts)
    counts = stored(chunks.select(F.explode("words").alias("entry")).groupBy("entry.lang", "entry.word")
                    .agg(F.sum("entry.n").alias("n")), "word-counts")
    vocabulary = with_ids(counts.filter(F.col("n") >= least))
    phrases = frequent_phrases(chunks, vocabulary, least)
    known = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "n"))

    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("cut"))
    sides = cuts.select("*", F.slice("ids", F.lit(1), F.col("cut")).alias("left"), F.slice("ids", F.col("cut") + 1, F.lit(LONGEST)).alias("right"))
    sides = (sides.join(known.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left")
             .join(known.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right"))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) as decimal(38, 0)) div (l + r)")
    weakest = sides.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    longer = (phrases.filter(F.size("ids") > 2).select(F.explode(_inner(F.col("ids"))).alias("ids"), "n")
              .groupBy("ids").agg(F.max("n").alias("within")))
    free = weakest.join(longer, "ids", "left").filter(F.expr(f"within is null or 100 * within < {covered} * a"))

    spelt = (free.select("ids", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "lang", "word"), "id")
             .groupBy("ids").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")))
    named = free.join(spelt, "ids").select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "weakest.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
