"""Conversation prefixes and exact searches against brute force, on rows made up for the tests.

The tables have nulls, repeated rows, ties and extra columns named like the operators' own.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linkrank.llm import conversation_prefixes, ranked_search, top_products

TURNS = "conv_id long, turn int, role string, text string, path string, depth long"


def trie_by_hand(conversations):
    """The nodes of ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    out = []
    for start, convs in members.items():
        below = [p for p in members if p[: len(start)] == start]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(start))
        out.append((
            convs[0], len(start), members[start[:-1]][0] if start else None, len(convs), len(children[start]),
            sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("parts", [1, 3, 8, 40])
def test_prefix_nodes_against_brute_force(spark, parts):
    rng = random.Random(parts)
    texts = ["", "hi", "größer", "a longer text", "hi there"]
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(120)}
    conversations |= {c: [("user", "hi"), ("", "hi")] for c in range(200_000, 200_060)}  # copies over several id ranges
    conversations[7] = [("user", "hi")] * 300
    rows = [(c, i if i else None, r or None, t or None, "x", 9) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", "x", 9)], TURNS).repartition(5)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = [tuple(r) for r in conversation_prefixes.prefix_nodes(turns, members).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got, key=repr) == trie_by_hand(conversations)


def test_no_conversations_have_no_prefixes(spark):
    assert conversation_prefixes.prefix_nodes(spark.createDataFrame([], TURNS)).count() == 0


def products_by_hand(vectors, queries, k):
    out = []
    for q, own in queries:
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q)
        out += [(q, place + 1, i, -s) for place, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("numbers_at_once", [4_000_000, 20])
def test_top_products_against_brute_force(spark, numbers_at_once):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = [(i, np.floor((centres[i % 6] + rng.normal(size=8) * 0.05) * 10 ** (i % 4 + 1)).astype(int).tolist()) for i in range(400)]
    vectors += [(i, vectors[3][1]) for i in range(400, 450)]  # ties
    vectors += [(450, [0] * 8), (451, [5, -3]), (452, []), (453, [2**28, -(2**28), 1])]
    schema = "id long, vector array<long>, length string, score long"
    rows = [(i, v, "x", 1) for i, v in vectors]
    table = spark.createDataFrame([*rows, (None, [1], "x", 1), (500, None, "x", 1)], schema).repartition(4)
    queries = [r for r in vectors if r[0] % 25 == 0 or r[0] > 449]
    found = top_products.top_products(table, table.where("id % 25 = 0 or id > 449"), k=7, per_bucket=32, numbers_at_once=numbers_at_once)
    assert sorted(tuple(r) for r in found.collect()) == products_by_hand(vectors, queries, 7)
    assert top_products.top_products(table.limit(0), table, k=7).count() == 0
    assert top_products.top_products(table, table.limit(0), k=7).count() == 0


def test_close_queries_are_pruned_by_coordinates():
    """Of a bucket around one direction, a query that already has close partners checks only a part."""
    rng = np.random.default_rng(1)
    far, near = rng.normal(size=(500, 16)) * 100, np.ones((20, 16)) * 100
    vectors = np.floor(np.concatenate((near, far))).astype(np.int64)
    bucket = top_products.Bucket.of(np.arange(520).tobytes(), vectors.tobytes())
    search = top_products.Search(top_products.Bucket.of(np.array([0]).tobytes(), vectors[:1].tobytes()), k=10)
    left = search._close_in_coordinates(0, bucket, 0.95)
    assert set(range(20)) <= set(left.tolist())
    assert len(left) < 260


def test_scaled_vectors(spark):
    rows = [(1, [0.5, -0.0001]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("-inf")]), (5, None), (6, [])]
    found = spark.createDataFrame(rows, "id int, v array<float>").select("id", top_products.scaled("v").alias("v")).collect()
    assert {r.id: r.v for r in found} == {1: [512, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking_by_hand(docs, searches, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = [(i, Counter(WORD.findall((t or "").translate(lower)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    words = defaultdict(set)
    for i, text in searches:
        words[i] |= set(WORD.findall((text or "").translate(lower)))
    out = []
    for i, terms in words.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(i, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("terms_at_once", [200_000, 5])
def test_ranked_search_against_brute_force(spark, terms_at_once):
    rng = random.Random(4)
    words = [a + b for a in "bdfgklmn" for b in ("a", "e", "i", "ö")]
    texts = [" ".join(rng.choices(words[: rng.choice([6, 32])], k=rng.choice([1, 4, 30, 200]))) for _ in range(300)]
    texts += [None, "", "  ", "!?", "Ba, be. BI", " ".join(rng.choices(words, k=50_000))] + [texts[0]] * 70
    docs = [*enumerate(texts), (5, texts[5]), (None, "ba ba")]
    searches = [("a", "Ba be"), ("a", "bi"), ("b", " ".join(words)), ("c", "zzz"), ("d", None), (None, "lö-lö"), ("e", texts[0])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "id long, text string, n long, terms string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in searches], "id string, text string, score long")
    found = ranked_search.top_documents(table, asked, k=20, terms_at_once=terms_at_once)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == ranking_by_hand(docs, searches, 20)
    assert ranked_search.top_documents(table.limit(0), asked).count() == 0
    assert ranked_search.top_documents(table, asked.limit(0)).count() == 0
