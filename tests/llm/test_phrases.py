"""Counts of phrases and their scores against plain versions of their definitions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sunledger.llm.phrases import collocations, numbered_chunks
from sunledger.llm.quotient_filter import Packing, counted, from_byte_columns, merged, runs


@pytest.mark.parametrize("words", [2, 3, 4])
@pytest.mark.parametrize("bits", [(8, 0), (17, 9), (31, 24)])
def test_filters_give_back_every_phrase_and_count(words, bits):
    packing = Packing(words, *bits)
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << packing.id_bits, (4000, words))
    ids[:50] = [(1 << packing.id_bits) - 1, 0, 1, 2][:words]
    a, b = packing.permuted(ids.T)
    assert packing.restored(a, b).tolist() == ids.tolist()
    assert max(a.max(), b.max()) < 1 << packing.half_bits
    parts, expected = [], Counter()
    for own in np.split(np.arange(4000), 4):
        own = np.concatenate((own, own[:100]))
        times = rng.integers(1, 400, len(own))
        parts += runs(packing, *counted(a[own], b[own], times))
        for phrase, n in zip(map(tuple, ids[own].tolist()), times.tolist()):
            expected[phrase] += n
    found = {}
    for quotient in {p.quotient for p in parts}:
        left, right, n = merged(packing, [p for p in parts if p.quotient == quotient])
        found |= zip(map(tuple, packing.restored(left, right).tolist()), n.tolist())
    assert found == expected
    assert [len(x) for x in counted(a[:0], b[:0], a[:0])] == [0, 0, 0] and runs(packing, a[:0], b[:0], a[:0]) == []


def plain_collocations(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_collocations_equal_plain_ones(spark):
    """Made-up texts: null and empty ones, odd blanks and marks, repeated rows, and one long text."""
    rng = random.Random(4)
    words = ["Solar", "panel", "the", "Éte", "éte", "a\x1cb", "of", "grid", "x", "rare"]
    rows = [(rng.choice(["en", "en", "de", None]), "".join(rng.choices(words, weights=[9, 9, 5, 3, 3, 3, 2, 2, 1, 0.2])[0] + rng.choice([" ", " ", " \t ", ", ", ".\n", "\x0b"])
                                                                     for _ in range(rng.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, "..."), ("xx", "once only")] + rows[:5] + [("en", "Solar panel of " * 3000)]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    for top in (7, 2000):
        assert sorted(map(tuple, collocations(docs, least=5, top=top).collect())) == plain_collocations(rows, 5, top)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.filter("text = ''")).count() == 0


def test_chunks_are_bounded_and_lose_no_word(spark):
    docs = spark.createDataFrame([("en", f"one two {i}, two") for i in range(100)], "lang string, text string").coalesce(1)
    chunks = numbered_chunks(docs, chunk_bytes=200).collect()
    assert 8 <= len(chunks) <= 12
    assert sum(w.n for c in chunks for w in c.words if w.word == "two") == 200
    for c in chunks:
        spelt = [c.words[i - 1].word if i else "" for i in from_byte_columns(np.frombuffer(c.tokens, np.uint8).reshape(4, -1)).tolist()]
        assert spelt[:5] == ["one", "two", c.words[2].word, "", "two"]
