"""Operators on texts against plain versions of their definitions, odd rows included."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm import token_files
from sunledger.llm.decontamination import Item, ItemIndex, benchmark_leaks, least_edits
from sunledger.llm.language import fit_language_model, identify_languages
from sunledger.llm.packing import SumOfSquaresPacker, Piece, pack_documents
from sunledger.llm.quality import judge_quality
from sunledger.llm.simhash import fingerprint, near_duplicates, near_links
from sunledger.llm.tokens import WordEncoder, vocabulary
from sunledger.llm.warc import read_archives, record, write_archives

WORDS = "the sun rises over a quiet field and warms every panel until evening falls again".split()


@pytest.fixture(scope="module")
def definition():
    return vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, empty, blank, long and repeated texts, null and repeated ids, a clashing column."""
    rng = random.Random(7)
    texts = [None, "", " \n\t", "Été, déjà vu!", "don't <|endoftext|> stop", "a\x1cb", "Sun. " * 9000, "x" * 5000]
    texts += [" ".join(rng.choices(WORDS, k=rng.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, "host", 1) for i, t in enumerate(texts)] + [(3, texts[3], None, 1), (None, "no id here", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int").repartition(3)


def ids_of(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_word_encoder_equals_the_tokenizer(definition):
    tokenizer = Tokenizer.from_str(definition)
    encoder = WordEncoder(tokenizer, capacity=5)
    texts = ["Straße, ÀÉÎ naïve... I'm 42.5% été x", "İstanbul ΣΑΣ\r\nword line", "<|endoftext|>a <|ENDOFTEXT|>", "word.,; (x)  y", "日本 語"]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_every_document_without_padding(spark, docs, definition):
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter((r.doc_id, tuple(ids_of(tokenizer, r.text, 2))) for r in docs.collect())
    pieces = pack_documents(docs, definition, width=256).collect()
    windows, found, parts = {}, Counter(), {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        parts.setdefault(p.doc_id, {}).setdefault(p.start, []).append(np.frombuffer(p.ids, "<u4").tolist())
    for spans in windows.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    for doc_id, starts in parts.items():
        copies = len(starts[0])
        found[doc_id, tuple(x for _, same in sorted(starts.items()) for x in same[0])] += copies
    assert found == expected
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_packer_bounds_the_windows_it_holds():
    packer = SumOfSquaresPacker(100, open_limit=10)
    windows = [w for i in range(500) for w in packer.place(Piece(i, 0, bytes(4 * 51), 51))]
    windows += packer.close()
    assert packer._n_open <= 10
    assert sum(p.length for w in windows for p in w) == 500 * 51


def test_token_files_give_every_document_back(spark, docs, definition, tmp_path):
    tokenizer = Tokenizer.from_str(definition)
    corpus = token_files.write_token_files(docs, str(tmp_path), definition, length=8)
    rows = sorted(token_files.read_document_digests(spark, corpus).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    at = 0
    for r in rows:
        ids = np.array(ids_of(tokenizer, texts[r.doc_id], 1), "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    reader = token_files.SequenceReader(corpus.paths[0])
    ids, mask = reader.sequence(0)
    assert len(ids) == len(mask) == 8 and ids.tolist() == next(reader.span(0, 8)).tolist()
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path), definition)
    assert token_files.read_document_digests(spark, empty).count() == 0


def plain_fingerprint(text):
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(marks, distance):
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m
    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return {m: find(m) for m in marks}


def test_fingerprint_groups(spark, docs):
    rows = docs.collect()
    marks = {r.text: plain_fingerprint(r.text) for r in rows}
    assert all(fingerprint(t, 4) == m for t, m in marks.items())
    roots = components(set(marks.values()), 4)
    first = {}
    for r in rows:
        if r.doc_id is not None:
            root = roots[marks[r.text]]
            first[root] = min(r.doc_id, first.get(root, r.doc_id))
    expected = Counter((r.doc_id, f"{marks[r.text]:016x}", first.get(roots[marks[r.text]])) for r in rows)
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    assert near_duplicates(docs.limit(0)).count() == 0


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    marks = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 5))) for _ in range(150)}
    links = near_links(spark.createDataFrame([(m,) for m in marks], "mark long"), 4, crowd=8).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links)
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m
    for r in links:
        root[find(r.a)] = find(r.b)
    assert len({find(m) for m in marks}) == len(set(components(marks, 4).values()))


def test_quality_counts_and_hosts(spark):
    good = [" ".join(random.Random(i).choices([w + str(k) for w in WORDS for k in range(9)], k=60)) for i in range(40)]
    rows = [(i, t, "good") for i, t in enumerate(good)]
    rows += [(100 + i, "too short", "bad") for i in range(60)] + [(200, good[0], "bad"), (201, good[1], None)]
    rows += [(300, None, "good"), (301, "# a | b\n\n# a | b\n" + "w x y z " * 30, "good"), (302, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("clash"))
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(judged) == len(rows)
    for doc_id, text, source in rows:
        words = (text or "").split()
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = judged[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert (r.base_failed, r.kept) == (failed, not failed and source != "bad")
    assert judge_quality(docs.limit(0)).count() == 0


def test_item_index_finds_what_measuring_everywhere_finds():
    rng = random.Random(5)
    for letters in ["ab", "abc"] * 1500:  # few letters, so that pieces repeat
        text = "".join(rng.choices(letters, k=rng.randint(20, 60)))
        start = rng.randint(0, len(text) - 15)
        item = list(text[start:start + 15])
        for _ in range(3):
            item[rng.randrange(15)] = rng.choice(letters + "x")
        budget = rng.randint(1, 3)
        distance = least_edits("".join(item), text)
        assert ItemIndex((Item(1, "".join(item), budget),)).leaks(text) == ([(1, distance)] if distance <= budget else [])


def test_least_edits_and_leaks(spark):
    rng = random.Random(5)
    for _ in range(500):
        pattern, text = ("".join(rng.choices("abc", k=k)) for k in (rng.randint(1, 12), rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert least_edits(pattern, text) == min(row)
    item = "which of these panels yields the most energy on a cloudy day in late autumn"
    edited = item.replace("cloudy", "clouded").replace(" ", "\n").upper()
    texts = [None, "", "before " + item + " after", edited, item[: len(item) // 2], edited * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "a"), (None, item)], "item_id long, text string")
    expected = [(2, 1, 0), (2, 3, 0), (3, 1, 2), (3, 3, 0), (5, 1, 2), (5, 3, 0)]
    assert sorted(map(tuple, benchmark_leaks(docs, items).collect())) == expected
    assert sorted(map(tuple, benchmark_leaks(docs, items, block_chars=1).collect())) == expected
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("block_chars", [1, 300, 4_000_000])
def test_every_text_under_one_item_id_is_found(spark, block_chars):
    """Made-up items that share ids and pieces, some repeated, against the distance to every one of them."""
    rng = random.Random(8)
    base = [" ".join(rng.choices(WORDS, k=8)) for _ in range(4)]
    items = [(i % 3, text) for i, text in enumerate(base + [b[:-3] + "xyz" for b in base] + base[:2])]
    docs = [(i, f"{rng.choice(base)} {b.replace('e', 'u', 1)} {rng.choice(base)[5:]}") for i, b in enumerate(base * 3)]
    expected = sorted((d, i, n) for d, text in docs for i, item in items if (n := least_edits(item, text)) <= int(0.05 * len(item)))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"), block_chars=block_chars)
    assert sorted(map(tuple, found.collect())) == expected and len({n for *_, n in expected}) > 1


def test_short_items_are_found_as_whole_words(spark):
    texts = ["So: WHAT is\npi?", "what is pi?", "what is pie?", "somewhat is pi?", "what was pi?", "what is pi?x somewhat is pi? (what is pi?)", "the sum"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is pi?"), (2, "is pi"), (3, " "), (4, "sum")], "item_id long, text string")
    found = sorted(map(tuple, benchmark_leaks(docs, items).collect()))
    assert found == [(0, 1, 0), (0, 2, 0), (1, 1, 0), (1, 2, 0), (3, 2, 0), (5, 1, 0), (5, 2, 0), (6, 4, 0)]


def test_benchmark_items_do_not_pass_through_the_driver(spark, monkeypatch):
    items = spark.createDataFrame([(i, f"which panel yields the most on day {i} of the year") for i in range(100, 150)], "item_id long, text string")
    frame, fetched = type(items), []

    def watched(fetch):
        def run(self, *args, **options):
            rows = list(fetch(self, *args, **options))
            fetched.append(len(rows))
            return rows
        return run
    with monkeypatch.context() as patch:
        for name in ("collect", "toLocalIterator"):
            patch.setattr(frame, name, watched(getattr(frame, name)))
        leaks = benchmark_leaks(items.withColumnRenamed("item_id", "doc_id"), items, error_rate=0, block_chars=500)
    assert max(fetched, default=0) <= 1
    assert sorted(map(tuple, leaks.collect())) == [(i, i, 0) for i in range(100, 150)]


def test_languages_of_held_back_texts(spark, data_root):
    """At least 95 % right on documents that the model has not seen, without any other evidence."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_back = F.col("doc_id") % 4 == 0
    model = fit_language_model(docs.filter(~held_back))
    none = F.lit(None).cast("string")
    texts = docs.filter(held_back & F.col("text").isNotNull() & F.col("lang").isNotNull()).select(
        "text", F.col("lang").alias("truth"), none.alias("declared"), none.alias("suffix"), none.alias("host"))
    found = identify_languages(texts, model)
    assert found.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0] >= 0.95


def test_other_evidence_decides_where_the_text_does_not(spark):
    rows = [(i, "ja nein und der die das ist nicht" if i % 2 else "yes no and the this that is not", "de" if i % 2 else "en") for i in range(40)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    schema = "text string, declared string, suffix string, host string, lang int"
    texts = [(t, lang, lang, f"{lang}.example", 0) for _, t, lang in rows]
    texts += [("zzz", "de", "de", "de.example", 1), ("zzz", "en", "en", "en.example", 2), (None, "de", None, None, 3), ("12 !", None, None, None, 4)]
    found = identify_languages(spark.createDataFrame(texts, schema).withColumnRenamed("lang", "n"), model).filter("n > 0").collect()
    assert {r.n: (r.lang, r.kept) for r in found} == {1: ("de", True), 2: ("en", True), 3: ("und", False), 4: ("und", False)}


def test_rare_languages_are_learnt_however_many_rows_there_are(spark):
    """Made-up labels: two rows of a rare language, one of them without id, among thousands of a common one."""
    rows = [(i, f"yes no and the this that is not {i}", "en") for i in range(6000)]
    rows += [(6000, "kyllä ei ja tämä tuo on", "fi"), (None, "ja ei ole se mikä tuo on", "fi"), (6001, "12", "xx")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for max_rows in (2000, 1):
        assert fit_language_model(labelled, max_rows).languages == ("en", "fi", "und")


def test_archives_in_small_ranges(spark, tmp_path):
    """Payloads hold whole records made up for the test; reading must not mistake them for real ones."""
    inner = record(9, "http://x", b"inner", None, "2020-01-01T00:00:00Z").decode()
    rows = [(i, "http://a/ \r\nb", inner * (i % 3) + "y" * (i % 50)) for i in range(120)] + [(200, None, None), (201, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    paths = write_archives(pages.repartition(2), str(tmp_path), file_bytes=40_000)
    holder = {}
    for page_id, _, html in rows:
        holder[html or ""] = max(page_id, holder.get(html or "", -1))
    expected = []
    for page_id, _, html in rows:
        data, last = (html or "").encode(), holder[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page_id, len(data), digest, "response" if last == page_id else "revisit", None if last == page_id else last))
    for range_bytes in (700, 1 << 20):
        read = read_archives(spark, paths, range_bytes=range_bytes)
        got = read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    with open(paths[0], "r+b") as cut:
        cut.truncate(os.path.getsize(paths[0]) - 10)
    assert read_archives(spark, paths).count() == len(rows) - 1
    assert read_archives(spark, write_archives(pages.limit(0), str(tmp_path))).count() == 0
