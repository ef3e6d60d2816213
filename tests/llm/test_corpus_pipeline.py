"""Stages from raw documents to training windows, on rows whose ids do not tell them apart."""

import random

from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_near_duplicates, keep_languages, keep_quality, pack_windows, run

WORDS = "the sun rises over a quiet field and warms every panel until evening falls again".split()


def test_stages_judge_rows_not_ids(spark, tmp_path):
    """Made-up documents: exact copies, null ids, and two texts that share an id."""
    one, two, three, four = (" ".join(random.Random(i).choices(WORDS, k=80)) for i in range(4))
    item = "which of these panels yields the most energy on a cloudy day"
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (3, f"{four} {item}"), (3, four[::-1]), (None, f"{item} {two[::-1]}")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    def kept(stage):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(map(tuple, found.collect()), key=str)

    assert kept(drop_near_duplicates) == sorted([rows[0], *rows[3:5], *rows[6:]], key=str)
    assert kept(drop_benchmark_leaks) == sorted([*rows[:6], rows[7]], key=str)


def test_every_stage_takes_odd_rows(spark, tmp_path):
    """Made-up documents: null and repeated ids, null and empty texts, exact copies, and columns named like those of the stages."""
    texts = [" ".join(random.Random(i).choices(WORDS, k=60 + i)) for i in range(12)]
    rows = [(i, t, "en", f"host{i % 3}") for i, t in enumerate(texts)] + [(1, texts[1], "en", None), (None, texts[2][::-1], None, "host1"),
            (5, None, "en", "host1"), (None, None, None, None), (6, "", "en", "host2"), (7, "too short", "en", "host2"), (8, "17 23 4 " * 20, "en", "host2")]
    docs = spark.createDataFrame([(*r, 1, "x", "y", "z", 2, True) for r in rows],
                                 "doc_id long, text string, lang string, source string, row_index int, row_key string, file string, path string, start int, kept boolean")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[3][:70])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for stage in (keep_quality, keep_languages, drop_near_duplicates, drop_benchmark_leaks):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept[stage] = sorted((r.text or "" for r in found.collect()))
        assert stage(spark, spark.read.schema(docs.schema).parquet(f"{tmp_path}/documents.parquet").filter("false"), str(tmp_path)).count() == 0
    everything = sorted(r[1] or "" for r in rows)
    assert kept[keep_quality] == sorted(t for t in everything if len(t) > 100 and "17 23" not in t)
    assert kept[keep_languages] == [t for t in everything if any(c.isalpha() for c in t)]
    assert kept[drop_near_duplicates] == sorted(set(everything))
    assert kept[drop_benchmark_leaks] == sorted(t for t in everything if texts[3][:70] not in t)
    assert sum(r.length for r in pack_windows(spark, docs, str(tmp_path)).collect()) > len(rows)

    packed = {r.doc_id for r in run(spark, str(tmp_path)).collect()}
    assert packed == {None, *range(12)} - {3}
    assert [name for name, _ in STAGES][0] == "quality rules"
