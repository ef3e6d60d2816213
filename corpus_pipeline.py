"""From raw documents to training windows: filter, deduplicate, decontaminate and pack.

``run(spark, folder)`` applies all stages to the folder's documents.  Each
stage is a function of the session, the documents that the one before kept, as
read from files, and the folder, whose other tables it may read.  All but the
last return the columns of documents.  Nulls, empty texts and repeated rows are
treated as the operators' docstrings say.  Every row is judged by itself,
whether its doc_id is null, repeated or its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sunledger.llm.decontamination import benchmark_leaks
from sunledger.llm.language import fit_language_model, identify_languages
from sunledger.llm.packing import pack_documents
from sunledger.llm.quality import judge_quality
from sunledger.llm.queries import table, word_vocabulary
from sunledger.llm.simhash import near_duplicates
from sunledger.llm.storage import stored


def with_row_key(docs: DataFrame) -> DataFrame:
    """Documents read from files, each in ``doc``, with a number in ``row_key`` that no other row has.

    The key is made of the row's file and place therein, so every reading gives
    the same, however the files are split among tasks.
    """
    paths = sorted(r.file_path for r in docs.select("_metadata.file_path").distinct().collect())
    files = docs.sparkSession.createDataFrame(list(enumerate(paths)), "file long, path string")
    placed = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    return placed.join(F.broadcast(files), F.col("place.file_path") == F.col("path")).select(
        "doc", (F.shiftleft("file", 40) + F.col("place.row_index")).alias("row_key"))


def without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents among ``rows`` whose row_key is not in ``rejected``.

    The keys are written first.  Spark then knows their size and sends them to
    all tasks while they are few, so that texts need not be moved.
    """
    return rows.join(stored(rejected.select("row_key"), name), "row_key", "left_anti").select("doc.*")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short and repetitive documents, and those of hosts where most fail."""
    rows = with_row_key(docs)
    judged = judge_quality(rows.select("row_key", "doc.text", "doc.source"))
    return without(rows, judged.filter("not kept"), "poor-documents")


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the documents declare."""
    rows = with_row_key(docs)
    texts = rows.select("row_key", "doc.text", F.col("doc.lang").alias("declared"),
                        F.lit(None).cast("string").alias("suffix"), F.col("doc.source").alias("host"))
    return without(rows, identify_languages(texts, fit_language_model(docs)).filter("not kept"), "unknown-languages")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or any if none has one."""
    rows = with_row_key(docs)
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), shingle_words=4, distance=4)
    groups = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id")
                    .join(rows.select("row_key", "doc.doc_id"), "row_key"), "duplicate-groups")
    order = F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", "row_key")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    return without(rows, groups.join(first, "row_key", "left_anti"), "duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    rows = with_row_key(docs)
    leaks = benchmark_leaks(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), table(spark, folder, "benchmark"))
    return without(rows, leaks.select(F.col("doc_id").alias("row_key")).distinct(), "leaks")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into windows of 4096."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result written before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
