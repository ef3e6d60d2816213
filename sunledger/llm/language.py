"""The language of texts, judged by the text itself and by where it comes from."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sunledger.llm.storage import stored

CELLS = 1 << 16
SLICE = 1 << 20
TEXTS_AT_ONCE = 256
UNKNOWN = "und"
BLANK = ord(" ")
LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else BLANK for b in range(256)], np.uint32)


def trigram_cells(text: str) -> Iterator[np.ndarray]:
    """The cell of each run of three bytes around a letter's byte, in lower case.

    Digits, marks and white space all count as a blank.  The cells come in
    slices of the text, so a long one takes little more memory than a short one.
    """
    for start in range(0, len(text), SLICE):
        after = text[start + SLICE: start + SLICE + 2].lower().encode()[:2]  # ends the runs that begin in this slice
        data = LETTERS[np.frombuffer(text[start: start + SLICE].lower().encode() + after, np.uint8)]
        runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != BLANK]
        yield (runs * np.uint32(2654435761)) >> np.uint32(16)  # multiplicative hashing to 16 bits


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of byte trigrams by language, the last for texts of no known one."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, text: str | None) -> list[float]:
        """Log likelihood of the whole text in each language, 0 for the likeliest.

        Trigrams overlap, so each counts for a third.
        """
        if not text or not re.search(r"[^\W\d_]", text):
            return [0.0] * len(self.languages)
        total = sum(self.weights[:, cells].sum(axis=1, dtype=np.float64) for cells in trigram_cells(text)) / 3
        return (total - total.max()).tolist()


def fit_language_model(labelled: DataFrame, max_rows: int = 2000) -> LanguageModel:
    """Learn trigram frequencies of every language in rows of doc_id, text and lang.

    Of each language about ``max_rows`` rows are used, those with the least
    hashes, or all rows if it has no more.  Equal rows count once.  Rows
    without text, letters or lang teach nothing.
    """
    usable = labelled.filter("lang is not null").filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    sizes = usable.select("lang", "hash").distinct().groupBy("lang").agg(
        F.count("*").alias("n_rows"), F.min("hash").alias("least"))
    # Hashes spread evenly, so the rows below a share of their range are that share of all rows.
    below = F.col("hash") / 2.0**64 + 0.5
    chosen = (usable.join(F.broadcast(sizes), "lang")
              .filter((below * F.col("n_rows") <= max_rows) | (F.col("hash") == F.col("least")))
              .dropDuplicates(["lang", "hash"]))
    counts: dict[str, np.ndarray] = {}
    for text, lang in chosen.select("text", "lang").toLocalIterator():
        for cells in trigram_cells(text):
            counts[lang] = counts.get(lang, 0.0) + np.bincount(cells, minlength=CELLS)
    languages = sorted(counts)
    table = np.array([counts[x] for x in languages] + [np.zeros(CELLS)]) + 0.5
    return LanguageModel((*languages, UNKNOWN), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def declared_language(html: Column) -> Column:
    """The main part of the language that a page's markup declares, such as fr for fr-CA; null without one."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    return F.nullif(found, F.lit(""))


def markup_text(html: Column) -> Column:
    """A page's text without scripts, styles and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")


def identify_languages(texts: DataFrame, model: LanguageModel, *, weight: float = 20.0, sure: float = 0.5) -> DataFrame:
    """Find each text's language by weighing all evidence for it.

    ``texts`` has the columns text, declared (a language code), suffix (the
    end of the address, such as org) and host.  Text likelihoods alone give a
    first estimate.  Sums of it by suffix and host are the priors: a host's
    shares are drawn by ``weight`` texts towards its suffix's, and those
    towards the shares of all texts.  They also tell how often each declared
    code stands on texts of each language, hence what the code is worth.

    Returns the columns of ``texts`` without text, with ``lang``,
    ``probability`` and ``kept``; columns of these names are replaced.  A text
    goes if no language reaches the probability ``sure``, if it is most likely
    of none that the model knows, or if it has no letters; its lang is then
    ``und``.  A model without languages keeps every text with letters.  Null
    evidence is left out of account.  Rows may repeat.
    """
    languages = model.languages
    each = range(len(languages))
    columns = [c for c in texts.columns if c not in ("text", "lang", "probability", "kept")]
    schema = texts.select(F.struct(*columns).alias("row"), F.lit(True).alias("has_letters"),
                          F.array(F.lit(0.0)).alias("evidence")).schema

    def read(batches):
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            row, text = batch.columns
            values = text.to_pylist()
            letters = [bool(t and re.search(r"[^\W\d_]", t)) for t in values]
            evidence = pa.array([model.evidence(t) for t in values], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([row, pa.array(letters), evidence], ["row", "has_letters", "evidence"])

    rows = texts.select(F.struct(*columns).alias("row"), F.col("text").cast("string")).mapInArrow(read, schema)
    rows = stored(rows, "language-evidence")

    def shares(weights: list[Column]) -> list[Column]:
        total = sum(weights[1:], weights[0])
        return [w / total for w in weights]

    first = shares([F.exp(F.get("evidence", F.lit(i))) for i in each])
    guessed = rows.filter("has_letters").select("row.declared", "row.suffix", "row.host", *(s.alias(f"n{i}") for i, s in enumerate(first)))
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in each]
    groups = stored(guessed.groupBy("declared", "suffix", "host").agg(*sums), "language-sums")
    overall = groups.agg(*sums).first()
    n_all = [(overall[i] or 0.0) + 1 for i in each]

    def drawn(prior: list[Column], prefix: str = "n") -> list[Column]:
        """Shares of the counts with ``weight`` texts of the prior added."""
        counts = [F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)) for i in each]
        return shares([c + weight * p for c, p in zip(counts, prior)])

    general = [F.lit(n / sum(n_all)) for n in n_all]
    by_suffix = groups.groupBy("suffix").agg(*sums).select("suffix", *(s.alias(f"s{i}") for i, s in enumerate(drawn(general))))
    by_host = groups.groupBy("suffix", "host").agg(*sums)
    priors = by_host.join(by_suffix, by_host.suffix.eqNullSafe(by_suffix.suffix)).select(
        by_host.suffix, "host", F.array(*map(F.log, drawn([F.col(f"s{i}") for i in each]))).alias("prior"))
    worth = groups.dropna(subset=["declared"]).groupBy("declared").agg(*sums).select(
        "declared", F.array(*(F.log((F.col(f"n{i}") + 1) / (n_all[i] + weight)) for i in each)).alias("worth"))
    priors, worth = stored(priors, "language-priors"), stored(worth, "language-declared")

    judged = (rows.join(priors, F.col("row.host").eqNullSafe(priors.host) & F.col("row.suffix").eqNullSafe(priors.suffix), "left")
              .join(worth, F.col("row.declared") == worth.declared, "left"))
    nothing = F.lit(0.0)
    posterior = [F.get("evidence", F.lit(i)) + F.coalesce(F.get("prior", F.lit(i)), nothing)
                 + F.coalesce(F.get("worth", F.lit(i)), nothing) for i in each]
    judged = judged.select("row", "has_letters", F.array(*posterior).alias("posterior"))
    best = F.array_max("posterior")
    probability = 1 / F.aggregate("posterior", F.lit(0.0), lambda total, p: total + F.exp(p - best))
    name = F.get(F.array(*map(F.lit, languages)), F.array_position("posterior", best).cast("int") - 1)
    judged = judged.select("row", "has_letters", name.alias("lang"), probability.alias("probability"))
    kept = F.col("has_letters") & (F.col("probability") >= sure)
    if len(languages) > 1:
        kept &= F.col("lang") != UNKNOWN
    return judged.select("row.*", F.when(kept, F.col("lang")).otherwise(UNKNOWN).alias("lang"), "probability", kept.alias("kept"))
