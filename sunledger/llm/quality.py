"""Quality rules for documents and for the hosts they come from."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from sunledger.llm.storage import stored

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def text_measures(docs: DataFrame) -> DataFrame:
    """Add word and repetition counts of the whole ``text`` to docs.

    ``n_words`` and ``word_chars`` count words, which ASCII white space
    separates, and their code points; ``n_symbols`` characters of markup and
    tables; ``n_dup_lines`` lines that hold a word and equal an earlier line;
    ``n_repeat_words`` words that lie in a run of eight words found more than
    once in the text.  A null text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": F.array_remove(F.split(text, BLANK + "+"), ""), "_lines": lines})
    hashed = split.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    last = F.size("_hashes") - WINDOW
    runs = hashed.withColumn("_runs", F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW))))))
    # Only where a run repeats are the runs sorted, which brings equal ones together.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    ordered = runs.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))

    def twin(item: Column, i: Column) -> Column:
        return (F.get("_sorted", i - 1)["run"] == item["run"]) | (F.get("_sorted", i + 1)["run"] == item["run"])

    starts = F.sort_array(F.transform(F.filter("_sorted", lambda item, i: F.coalesce(twin(item, i), F.lit(False))),
                                      lambda item: item["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("before")),
        lambda done, at: F.struct((done["n"] + F.least(F.lit(WINDOW), at - done["before"])).alias("n"), at.alias("before")),
        lambda done: done["n"])
    measured = ordered.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    })
    return measured.drop("_words", "_lines", "_hashes", "_runs", "_sorted")


def base_failed() -> Column:
    """True for texts of under 20 words or with over 30 % of their words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def any_rule_failed() -> Column:
    """True for texts that fail the base rules, or a rule that tells on hosts rather than on one text."""
    words = F.col("n_words")
    return (base_failed() | (10 * F.col("n_symbols") > words) | (F.col("word_chars") > 12 * words)
            | (F.col("word_chars") < 2 * words) | (10 * F.col("n_dup_lines") > words))


class BetaPrior(NamedTuple):
    """What is known of a host's failure rate before any of its documents is seen."""

    failed: float
    passed: float


def failure_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to the hosts' own rates by their mean and spread.

    ``hosts`` has ``n_docs`` and ``n_failed`` for each host.  The spread that
    chance alone gives to rates of few documents is taken off first.  Hosts
    that differ no more than by chance share one rate, and a single host
    cannot differ.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    total, failed, n_hosts = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.count("*")).first()
    if not total:
        return BetaPrior(1.0, 1.0)
    mean = (failed + 1) / (total + 2)
    spread, chance = hosts.agg(F.avg((rate - mean) ** 2), F.avg(mean * (1 - mean) / F.col("n_docs"))).first()
    between = max(spread - chance, 0.0)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), total) if between else float(total)
    return BetaPrior(mean * weight, (1 - mean) * weight)


def judge_quality(docs: DataFrame, *, host: str = "source", most_failures: float = 0.5, doubt: float = 3.0) -> DataFrame:
    """Judge documents by the base rules and by how often their host fails all rules.

    A host's failure rate is drawn towards that of the other hosts, the more
    so the fewer documents it has.  All documents of a host whose rate is then
    above ``most_failures`` go.  Documents that pass the base rules but fail
    another one go if their host is worse than the rest: its rate lies more
    than ``doubt`` standard deviations above the general one.  Hosts that
    differ only by chance are never that far apart.

    Returns the columns of ``docs`` without its text, the counts of
    ``text_measures``, ``base_failed`` and ``kept``.  Columns of ``docs`` with
    these names are replaced.  Documents of a null host are judged by the base
    rules alone; null and empty texts fail them.  Rows and ids may repeat.
    """
    measured = text_measures(docs).withColumn("base_failed", base_failed()).withColumn("_failed", any_rule_failed())
    measured = stored(measured.drop("text"), "quality-measures")
    hosts = stored(measured.filter(F.col(host).isNotNull()).groupBy(host)
                   .agg(F.count("*").alias("n_docs"), F.count_if("_failed").alias("n_failed")), "quality-hosts")
    prior = failure_prior(hosts)
    rate = (F.col("n_failed") + prior.failed) / (F.col("n_docs") + prior.failed + prior.passed)
    general = prior.failed / (prior.failed + prior.passed)
    error = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + prior.failed + prior.passed + 1))
    verdicts = hosts.select(host, (rate > most_failures).alias("_rejected"), (rate - general > doubt * error).alias("_doubted"))
    judged = measured.join(verdicts, host, "left")
    refused = F.coalesce(F.col("_rejected") | (F.col("_failed") & F.col("_doubted")), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~refused).drop("_rejected", "_doubted", "_failed")
