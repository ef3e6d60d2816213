"""Jobs over a folder of corpus tables: documents, pages, benchmark and conversations.

Each job takes the session and the folder and applies one operator of this
package to a whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sunledger.llm.centroids import cluster_vectors
from sunledger.llm.chat import best_paths, format_conversations, read_loss_text, read_turns, threads
from sunledger.llm.decontamination import benchmark_leaks
from sunledger.llm.language import declared_language, fit_language_model, identify_languages, markup_text
from sunledger.llm.packing import pack_documents
from sunledger.llm.phrases import collocations
from sunledger.llm.quality import judge_quality
from sunledger.llm.sharding import document_size, shard_by_bytes
from sunledger.llm.simhash import near_duplicates
from sunledger.llm.storage import shared_folder, stored
from sunledger.llm.token_files import read_document_digests, write_token_files
from sunledger.llm.tokens import vocabulary
from sunledger.llm.url_rules import HostRule, HostWordRule, TextRule, address_parts, judge_urls
from sunledger.llm.warc import read_archives, write_archives

HOST_RULES = [
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
]
TEXT_RULES = [
    TextRule("block", "/wp-login.php"),
    TextRule("block", "/wp-admin/"),
    TextRule("block", "/cgi-bin/"),
    TextRule("block", "/cart/*checkout"),
    TextRule("block", "?phpsessid="),
    TextRule("block", "&phpsessid="),
]
# Words that name gambling, pill, advertising, adult and loan hosts.  Only those
# that no common word contains may stand inside a longer one: "bespoke rugs"
# holds poker, "specialist" cialis and "alphabet" bet.
JUNK_WORDS = [
    "*casino*", "*jackpot*", "*roulette*", "*gambling*", "*sportsbook*", "poker*", "blackjack", "bet", "bets", "betting", "bookmakers",
    "*viagra*", "cialis", "pill", "pills",
    "ads", "adserver", "adservice", "adtrack", "adtracker", "popunder",
    "porn", "porno", "xxx", "escorts",
    "payday", "warez",
]
JUNK_RULES = [HostWordRule("block", word) for word in JUNK_WORDS]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 4096 ids."""
    pieces = pack_documents(table(spark, folder, "documents"), word_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each one's place, length and checksum."""
    target = shared_folder(spark, "token-files")
    corpus = write_token_files(table(spark, folder, "documents"), target, word_vocabulary())
    return read_document_digests(spark, corpus)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, distance=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's url."""
    judged = judge_urls(table(spark, folder, "pages").select("page_id", "url"), HOST_RULES, TEXT_RULES + JUNK_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' places in 24 shards of nearly equal bytes."""
    placed = shard_by_bytes(table(spark, folder, "documents").select("doc_id", "text"), 24)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", document_size().alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and tell what can be read back from the result."""
    chats = format_conversations(best_paths(threads(conversations)))
    read = chats.select("tree_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, and which."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page; ``kind`` tells which of the two doc_id counts.

    Documents declare their ``lang`` and have their source as host, but no
    address.  Pages declare a language in their markup.
    """
    documents = table(spark, folder, "documents")
    model = fit_language_model(documents)
    host = address_parts(F.col("url"))[0]
    pages = table(spark, folder, "pages").select(
        F.lit("page").alias("kind"), F.col("page_id").alias("doc_id"), markup_text(F.col("html")).alias("text"),
        declared_language(F.col("html")).alias("declared"), F.substring_index(host, ".", -1).alias("suffix"), host.alias("host"))
    texts = documents.select(
        F.lit("document").alias("kind"), "doc_id", "text", F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return identify_languages(texts.unionByName(pages), model).select("kind", "doc_id", "lang", "probability", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and tell what is read back of each."""
    pages = table(spark, folder, "pages")
    paths = write_archives(pages, shared_folder(spark, "archives"))
    return read_archives(spark, paths).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with components in steps of a 64th.

    Vectors with other than 64 components, or with null or non-finite ones, are
    left out.  The first centroids are the vectors whose ids have the least
    SHA-256 digests, so they depend on nothing but the ids.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long"))
    vectors = stored(table(spark, folder, "embeddings").filter((F.size("embedding") == 64) & usable)
                     .select("vec_id", whole.alias("vector")), "whole-vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = [r.vector for r in vectors.orderBy(F.asc_nulls_last(digest), "vector").limit(16).collect()]
    found, centroids = cluster_vectors(vectors, starts, rounds=3)
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))  # a row a cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"))
