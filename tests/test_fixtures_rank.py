"""Ranks of small hand-made graphs under both rules, in 64 and 32 bits."""

import pytest

from linkrank.operators import ranking


def edges_of(spark, text):
    pairs = [tuple(e.split(":", 1)) for e in text.split()]
    return spark.createDataFrame(pairs, "src string, dst string")


def ranks_of(df):
    return {r["id"]: r["rank"] for r in df.collect()}


STAR = "1:2 1:3 1:4 2:1 3:1 4:1"
WORKED = "A:D B:C C:A D:B C:D"
CHAIN = "a:b b:c"
DUPLICATE = "a:b a:b a:c b:a c:a"
SELF_LOOP = "a:a a:b b:a"
SOURCE_ONLY = "s:a a:b b:a"

CASES = [
    (STAR, 1, {"1": 2.7, "2": 0.433333333, "3": 0.433333333, "4": 0.433333333}, None),
    (STAR, 2, {"1": 1.255, "2": 0.915, "3": 0.915, "4": 0.915}, None),
    (STAR, 3, {"1": 2.48325, "2": 0.505583333, "3": 0.505583333, "4": 0.505583333}, None),
    (WORKED, 1, {"A": 0.575, "B": 1, "C": 1, "D": 1.425}, None),
    (WORKED, 2, {"A": 0.575, "B": 1.36125, "C": 1, "D": 1.06375}, None),
    (CHAIN, 0, {"a": 1, "b": 1}, {"a": 1, "b": 1}),
    (CHAIN, 1, {"a": 0.15, "b": 1, "c": 1}, {"b": 1, "c": 1}),
    (CHAIN, 2, {"a": 0.15, "b": 0.2775, "c": 1}, {"c": 1}),
    (CHAIN, 3, {"a": 0.15, "b": 0.2775, "c": 0.385875}, {}),
    (DUPLICATE, 1, {"a": 1.85, "b": 0.716666667, "c": 0.433333333}, {"a": 1.85, "b": 0.575, "c": 0.575}),
    (DUPLICATE, 2, {"a": 1.1275, "b": 1.198333333, "c": 0.674166667}, {"a": 1.1275, "b": 0.93625, "c": 0.93625}),
    (SELF_LOOP, 1, {"a": 1.425, "b": 0.575}, None),
    (SELF_LOOP, 2, {"a": 1.244375, "b": 0.755625}, None),
    (SOURCE_ONLY, 1, {"a": 1.85, "b": 1, "s": 0.15}, {"a": 1.85, "b": 1}),
    (SOURCE_ONLY, 2, {"a": 1.1275, "b": 1.7225, "s": 0.15}, {"a": 1, "b": 1.7225}),
]


@pytest.mark.parametrize("text,steps,retain,prune", CASES)
def test_small_graphs(spark, text, steps, retain, prune):
    edges = edges_of(spark, text)
    got = ranks_of(ranking.rank(edges, steps, rule="retain"))
    assert got.keys() == retain.keys()
    for k, v in retain.items():
        assert got[k] == pytest.approx(v, abs=1e-8)
    expected_prune = retain if prune is None else prune
    got = ranks_of(ranking.rank(edges, steps, rule="prune"))
    assert got.keys() == expected_prune.keys()
    for k, v in expected_prune.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


def test_published_digits(spark):
    edges = edges_of(spark, STAR)
    doubles = ranks_of(ranking.rank(edges, 2, rule="prune"))
    assert repr(doubles["1"]) == "1.255"
    assert repr(doubles["2"]) == "0.9149999999999999"
    floats = ranking.rank(edges, 2, rule="retain", precision="float32")
    text = {r["id"]: r["t"] for r in floats.selectExpr("id", "cast(rank as string) t").collect()}
    assert text == {"1": "1.255", "2": "0.9150001", "3": "0.9150001", "4": "0.9150001"}


def test_hub_split_gives_same_ranks(spark):
    # A made-up star where one page links to many, forced onto the hub path.
    pairs = [("hub", str(i)) for i in range(50)] + [(str(i), "hub") for i in range(50)] + [("x", "hub")] * 3
    edges = spark.createDataFrame(pairs, "src string, dst string")
    plain = ranks_of(ranking.rank(edges, 4))
    graph = ranking.link_graph(edges, "retain", hub_rows=10)
    assert graph.hub_count == 1
    split = ranks_of(ranking.run(graph, 4).ranks)
    graph.unpersist()
    assert plain.keys() == split.keys()
    for k in plain:
        assert split[k] == pytest.approx(plain[k], rel=1e-12)


def test_negative_steps_rejected(spark):
    with pytest.raises(ValueError):
        ranking.rank(edges_of(spark, STAR), -1)
