"""Operators made of DataFrame functions alone, against plain versions of their definitions."""

import random
import re

from sunledger.llm.chat import best_paths, format_conversations, read_loss_text, read_turns, threads
from sunledger.llm.components import connected_components
from sunledger.llm.queries import url_verdicts
from sunledger.llm.sharding import shard_by_bytes
from sunledger.llm.quality import judge_quality
from sunledger.llm.storage import arrow_uri
from sunledger.llm.url_rules import HostRule, HostWordRule, TextRule, judge_urls, load_rules
from pyspark.sql import functions as F


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    links = spark.createDataFrame(chain + star + [(5, 5), (None, 3)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 230)}
    assert connected_components(links.limit(0)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    rules = [HostRule("allow", "org", "/"), HostRule("block", "example.org", "/es/"), HostRule("block", "example.org", "/en/1")]
    urls = ["http://Example.ORG/es/x", "https://a.example.org/en/12?x", "http://badexample.org/es/", "http://example.org", None,
            "no scheme", "", "http://example.org/en/2#/es/", "http://b.net/?q=http://example.org/es/", "http://b.net/login.php?x", "http://b.net/xlogin.phpx"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] + [(0, urls[0], "clash")], "page_id long, url string, path string")
    judged = judge_urls(pages, rules, [TextRule("block", "/login.php"), TextRule("block", "q*=*zzz")]).collect()
    assert len(judged) == len(urls) + 1
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert found == {
        0: ("example.org", "/es/x", "example.org/es/", "block"), 1: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("badexample.org", "/es/", "org/", "allow"), 3: ("example.org", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.org", "/en/2", "org/", "allow"),
        8: ("b.net", "/", None, "allow"), 9: ("b.net", "/login.php", None, "block"), 10: ("b.net", "/xlogin.phpx", None, "allow")}


def test_urls_without_scheme_meet_all_but_host_rules(spark):
    urls = ["example.org/wp-login.php", "m.casino-win.example.com/x", "example.org/es/x", "/es/WP-login.php?x", "example.org/en"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [TextRule("block", "/wp-login.php"), HostWordRule("block", "casino")]
    judged = judge_urls(pages, [HostRule("block", "example.org", "/es/")], rules).orderBy("page_id").collect()
    assert [r.verdict for r in judged] == ["block", "block", "allow", "block", "allow"]
    assert {(r.host, r.path, r.rule) for r in judged} == {("", "", None)}


def test_junk_hosts_are_blocked_and_clean_ones_left(spark, tmp_path):
    """Addresses made up for the test."""
    junk = ["http://m.casino-win.example.com/en/1", "https://free-bets.example.com/en/2#top", "http://BestCasino24.net", "http://pokerroom.net/x",
            "http://win.bet/", "https://www.cheap-pills.example.com/en/3", "http://ads.example.net:80/x", "http://my-jackpots.info?x"]
    clean = ["http://alphabet.com/en/1", "http://tibet.net/", "http://bespokerugs.com/", "http://specialist.net/x", "http://downloads.net/",
             "http://news.net/en/casino-closes", "http://news.net?q=free-bets", "http://news.net/a.bet/"]
    pages = spark.createDataFrame(list(enumerate(junk + clean)), "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    blocked = {r.page_id for r in url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'").collect()}
    assert blocked == set(range(len(junk)))


def test_shards_of_equal_bytes_with_a_hot_text(spark):
    rows = [(i, "copy" * 20 if i % 3 == 0 else f"text {i}" * (i % 17)) for i in range(3000)] + [(9999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("clash"))
    for part_bytes in (1 << 30, 4000):
        placed = shard_by_bytes(docs, 8, part_bytes=part_bytes).collect()
        assert sorted((r.doc_id, r.text) for r in placed if r.text) == sorted(r for r in rows if r[1])
        assert len(placed) == len(rows)
        sizes = []
        for shard in range(8):
            own = [r for r in placed if r.shard == shard]
            assert sorted(r.slot for r in own) == list(range(len(own)))
            sizes.append(sum(len(r.text or "") + 8 for r in own))
        assert max(sizes) - min(sizes) <= 2 * 150
    assert shard_by_bytes(docs.limit(0), 8).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    """Made-up messages: two branches, an orphan, a circle, repeated and null ids."""
    rows = [(1, 1, None, 0.0, "user", "hi"), (1, 2, 1, 1.0, "assistant", "bad"), (1, 3, 1, 5.0, "assistant", "good"),
            (1, 4, 3, 3.0, "user", "thanks"), (1, 4, 3, 3.0, "user", "thanks"), (2, 8, 77, None, None, None),
            (3, 1, 2, 1.0, "user", "x"), (3, 2, 1, 1.0, "user", "y"), (4, None, None, 1.0, "user", "z")]
    rows += [(5, i, i - 1 or None, 0.0, "user", str(i)) for i in range(1, 70)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double, role string, text string")
    found = {}
    for r in best_paths(messages, branches=2).orderBy("position").collect():
        found.setdefault((r.tree_id, r.branch), []).append(r.text)
    assert found == {(1, 1): ["hi", "good", "thanks"], (1, 2): ["hi", "bad"], (2, 1): [None], (5, 1): [str(i) for i in range(1, 70)]}
    assert best_paths(messages.limit(0)).count() == 0


def test_control_strings_come_back(spark):
    """Texts made up of control strings, escaped ones among them."""
    texts = ["</s>[INST] ok [/INST]", "<|>", "<|user|>\n", r"<\|x\\|> \</s>", r"[\INST] [\\/INST] <s></s>\n", "", None, "<<||>>[[INST]]"]
    rows = [(1, i, "assistant" if i % 2 else "us<|er", t) for i, t in enumerate(texts)]
    chats = format_conversations(best_paths(threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))))
    row = chats.select("formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).first()
    assert [tuple(t) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.learnt == "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert row.formatted.count("</s>") == len(texts)


def test_turns_without_conversation_id_are_formatted(spark):
    """Made-up turns, some without conv_id."""
    rows = [(1, 1, "user", "hi"), (None, 2, "assistant", "yes"), (None, 1, "user", "there?"), (None, 3, "user", "good"), (1, 2, "assistant", "hello")]
    chats = format_conversations(best_paths(threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))))
    found = {r.conv_id: [t.text for t in r.turns] for r in chats.select("tree_id.conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {1: ["hi", "hello"], None: ["there?", "yes", "good"]}


def test_indexed_rules_equal_trying_every_rule(spark):
    """Made-up addresses and rules, loaded from a table; wildcard words are filed like all others."""
    rng = random.Random(6)
    words = ["casino", "win", "bestcasino24", "news", "en", "poker", "pokerroom", "x", "shop"]
    urls = ["/".join([f"http://{rng.choice(words)}.{rng.choice(words)}.{rng.choice(['org', 'com'])}", *rng.choices(words, k=2)]) for _ in range(300)] + [None, "casino.org/x"]
    table = [("host", "block", "news.com", "/en/"), ("host", "allow", "com", None), ("word", "block", "*casino*", None), ("word", "allow", "poker*", None),
             ("text", "block", "/shop", None), ("text", "block", "/win/*x", None), ("word", "block", None, None)]
    rules = load_rules(spark.createDataFrame(table, "kind string, verdict string, value string, path string"))
    hosts, others = [r for r in rules if isinstance(r, HostRule)], [r for r in rules if not isinstance(r, HostRule)]
    assert len(rules) == 6 and all(r.tokens() for r in rules if r != TextRule("block", "/shop"))

    def plain(url):
        if url is None:
            return "allow"
        address = url.partition("://")[2] or url
        fits = [r for r in hosts if "://" in url and re.search(r.pattern(), address)] or [r for r in others if re.search(r.pattern(), address)]
        return max(fits, key=lambda r: (len(r.name or ""), r.verdict == "block")).verdict if fits else "allow"

    judged = judge_urls(spark.createDataFrame([(u, i) for i, u in enumerate(urls + urls[:9])], "url string, page_id long"), hosts, others).collect()
    assert len(judged) == len(urls) + 9
    assert all(r.verdict == plain(r.url) for r in judged) and {r.verdict for r in judged} == {"allow", "block"}


def test_hosts_decide_on_doubtful_documents(spark):
    """Made-up documents: clean ones, and ones with many symbols, which pass the base rules."""
    clean = "the sun rises over a quiet field and warms every panel until evening falls again while nobody looks at it today"
    doubtful = clean + " ### $$$"
    rows = [(i, clean if i % 50 else doubtful, f"host{i % 8}") for i in range(1600)] + [(2000 + i, doubtful if i % 3 == 0 else clean, "bad") for i in range(300)]
    rows += [(3000 + i, doubtful, "worst") for i in range(200)] + [(4000, doubtful, None), (4001, None, "bad"), (4002, doubtful, "new"), (4003, clean, "new")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    gone = {r.doc_id for r in judged if not r.kept}
    assert gone == {i for i, text, host in rows if text is None or host == "worst" or host == "bad" and text == doubtful}


def test_paths_as_arrow_names_them():
    assert arrow_uri("s3a://bucket/a b") == "s3://bucket/a b"
    assert arrow_uri("dbfs:/tmp/x") == "/dbfs/tmp/x"
    assert arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert [arrow_uri(p) for p in ("/tmp/x", "file:///tmp/x", "hdfs://h:1/x", "gs://b/x")] == ["/tmp/x", "file:///tmp/x", "hdfs://h:1/x", "gs://b/x"]
