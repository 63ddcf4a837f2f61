"""The word index, topic ranks and merged URLs against plain Python. Small tables are made up for the tests."""

import os
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from linkrank.functions.text import merged_url
from linkrank.operators import ranking, search_index, topic_ranks
from linkrank.plans import page_search, url_profiles
from linkrank.sources.tables import colon_edges, read_table, url_edges

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
COPIES = "page string, text string, links array<struct<target:string,anchor:string>>"


def counts_by_hand(copies):
    texts, anchors = Counter(), Counter()
    for page, text, links in copies:
        texts.update((w, page) for w in WORD.findall((text or "").lower()))
        for link in links or []:
            if link and link[0]:
                anchors.update((w, link[0]) for w in WORD.findall((link[1] or "").lower()))
    return {k: (texts[k], anchors[k]) for k in texts.keys() | anchors.keys()}


def test_index_is_right_and_one_word_reads_one_shelf(spark, scratch):
    copies = [
        ("a", "Garden, garden and\tÜBUNG 12", [("b", "the Garden"), ("b", "THE garden"), ("", "x"), None, (None, "y"), ("c", None)]),
        ("b", None, None), ("c", "", []), ("d", " - ", [("a", "é e\u0301"), ("zz", "no copy")]),
    ]
    ranks = spark.createDataFrame([("a", 1.5), ("x", 2.0)], "id string, rank double")
    path = f"{scratch}/index"
    index = page_search.build_index(spark.createDataFrame(copies, COPIES), ranks, path)
    got = {(r.term, r.page): (r.text_count, r.anchor_count) for r in index.collect()}
    assert got == counts_by_hand(copies)
    assert {r.page: r["rank"] for r in index.collect()} == {"a": 1.5, "b": None, "zz": None}
    found = search_index.look_up(spark, path, "GARDEN")
    assert sorted((r.page, r.text_count, r.anchor_count) for r in found.collect()) == [("a", 2, 0), ("b", 0, 2)]
    shelves = {f.split("shelf=")[1].split("/")[0] for f in found.inputFiles()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(term,garden)" in plan
    assert len(shelves) > 1  # the folder has more shelves than the plan reads


def test_index_counts_over_stored_pages(spark, data_dir):
    copies = read_table(spark, os.path.join(data_dir, "odd"), "page_copies")
    rows = [(r.page, r.text, r.links) for r in copies.collect()]
    got = {(r.term, r.page): (r.text_count, r.anchor_count) for r in search_index.word_counts(copies).collect()}
    assert got == counts_by_hand(rows)


def topic_ranks_by_hand(edges, about, steps):
    degree = Counter(s for s, _ in edges)
    pages = {p for e in edges for p in e}
    ranks = {s: 1.0 for s in degree if s in about}
    for _ in range(steps):
        sums = defaultdict(float)
        for s, t in edges:
            sums[t] += ranks.get(s, 0.0) / degree[s]
        ranks = {p: 0.85 * sums[p] + (0.15 if p in about else 0.0) for p in pages}
    return {p: r for p, r in ranks.items() if r > 0}


@pytest.mark.parametrize("steps", [0, 3, 10])
def test_topic_ranks(spark, steps):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "d"), ("e", "f"), ("f", "g"), ("h", "a")]
    about = {"one": {"a", "nowhere"}, "two": {"d", "g", "e"}, "none": set()}
    rows = [(p, t) for t, pages in about.items() for p in pages] + [("a", "one"), ("b", "unasked")]
    got = topic_ranks.topic_ranks(spark.createDataFrame(edges, "src string, dst string"),
                                  spark.createDataFrame(rows, "id string, topic string"), list(about), steps)
    expected = {(t, p): r for t, pages in about.items() for p, r in topic_ranks_by_hand(edges, pages, steps).items()}
    assert {(r.topic, r.id): r["rank"] for r in got.collect()} == pytest.approx(expected)


def test_a_topic_of_all_pages_gives_the_plain_ranks(spark, data_dir):
    edges = colon_edges(spark, os.path.join(data_dir, "sf0.001"))
    about = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("topic", F.lit("all"))
    got = {r.id: r["rank"] for r in topic_ranks.topic_ranks(edges, about, ["all"]).collect()}
    assert got == pytest.approx({r.id: r["rank"] for r in ranking.rank(edges, 10).collect()})


def test_pages_about_topics(spark):
    rows = [("a", "My GARDEN.", None), ("b", "gardens", None), ("c", "music-garden", None), ("d", None, None), ("e", "é́garden", None)]
    found = page_search.pages_about(spark.createDataFrame(rows, COPIES), ("garden", "music"))
    assert sorted(tuple(r) for r in found.collect()) == [("a", "garden"), ("c", "garden"), ("c", "music")]


def merged_by_hand(url):
    url = url.split("#")[0]
    found = regex.match(r"(?s)((?:(?!://).)*://[^/?]+)(.*)", url)
    if found:
        site, rest = found.groups()
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in site)
        url = lower + ("" if rest.startswith("/") else "/") + rest
    url = "".join(c if ord(c) < 128 else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    return regex.sub("%[0-9a-fA-F]{2}", lambda m: m[0].upper(), url)


def test_merged_urls(spark, data_dir):
    urls = [
        "HTTP://Ex.Example", "http://ex.example?q=A#b", "http://ex.example/Ä/%c3%a4/%zz%%41%4", "x#http://a.b", "http:///p://Q", "://h", "",
        "https://MÜNCHEN.example/ß\U0001f600", "http://ex.example/a/", "no host/É%e9",
    ]
    urls += [r.src for r in url_edges(spark, os.path.join(data_dir, "odd")).select("src").distinct().collect()]
    frame = spark.createDataFrame([(u,) for u in urls], "url string").select("url", merged_url("url").alias("merged"))
    rows = frame.select("url", "merged", merged_url("merged").alias("again")).collect()
    assert {r.url: r.merged for r in rows} == {u: merged_by_hand(u) for u in urls}
    assert all(r.merged == r.again for r in rows)


def test_merged_pages_share_their_rank(spark):
    edges = [("http://a.b", "http://a.b/x"), ("HTTP://A.b/", "http://a.b/x#1"), ("http://a.b/x", "http://a.b/"), ("http://c.d/", "http://a.b/")]
    got = {r.url: (r.spellings, r["rank"]) for r in url_profiles.merge_spellings(spark.createDataFrame(edges, "src string, dst string"), 1).collect()}
    assert got == {"http://a.b/": (3, pytest.approx(0.15 + 0.85 * 2)), "http://a.b/x": (2, pytest.approx(1.0)), "http://c.d/": (1, None)}
