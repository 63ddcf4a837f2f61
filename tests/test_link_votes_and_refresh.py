"""Unequal links and refreshed states against small computations in plain Python. All rows are made up for the tests."""

import math
from collections import defaultdict

import pytest

from linkrank.plans import link_votes


def test_anchor_links_weigh_by_words(spark):
    rows = [("a", [("b", "two words"), ("b", None), ("", "x"), (None, "x"), None, ("c", " - ")]), ("d", None), ("e", [])]
    table = spark.createDataFrame(rows, "page string, links array<struct<target:string,anchor:string>>")
    got = sorted(tuple(r) for r in link_votes.anchor_links(table).collect())
    assert got == [("a", "b", 1), ("a", "b", 3), ("a", "c", 1)]


def test_hubs_and_authorities(spark):
    links = [("a", "x"), ("a", "y"), ("b", "x"), ("c", "y"), ("c", "x"), ("x", "a"), ("a", "x")]
    hub, authority = dict.fromkeys({s for s, _ in links}, 1.0), {}

    def summed(pairs, scores):
        out = defaultdict(float)
        for s, t in pairs:
            out[t] += scores.get(s, 0.0)
        length = math.sqrt(sum(v * v for v in out.values()))
        return {k: v / length for k, v in out.items()}

    for _ in range(20):
        authority = summed(set(links), hub)
        hub = summed({(t, s) for s, t in links}, authority)
    frame = spark.createDataFrame(links, "src string, dst string")
    got = {r.id: (r.hub, r.authority) for r in link_votes.score_hubs_and_authorities(frame).collect()}
    assert got.keys() == {"a", "b", "c", "x", "y"}
    for page, (h, a) in got.items():
        assert h == pytest.approx(hub.get(page, 0.0), abs=1e-12)
        assert a == pytest.approx(authority.get(page, 0.0), abs=1e-12)
    assert link_votes.score_hubs_and_authorities(frame.limit(0)).count() == 0
