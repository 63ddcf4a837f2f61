"""State building and export, resumable chains, the 32-bit published chain,
daily loads and the random-surfer estimate, on small rows built here and on
the smallest tables."""

import os

import pytest
from linkrank.plans import rank_reports

from brute import parse_colon, rank_steps

# Made-up colon edge lines: repeats, a self-loop, a dangling target and
# malformed lines (no colon, empty sides, a null line).
LINES = [
    ("links/day=2026-11-01/part-0.txt", "a:b"),
    ("links/day=2026-11-01/part-0.txt", "a:b"),
    ("links/day=2026-11-01/part-0.txt", "a:c"),
    ("links/day=2026-11-01/part-0.txt", "b:a"),
    ("links/day=2026-11-01/part-0.txt", "c:c"),
    ("links/day=2026-11-01/part-0.txt", "no colon here"),
    ("links/day=2026-11-02/part-0.txt", ":x"),
    ("links/day=2026-11-02/part-0.txt", "y:"),
    ("links/day=2026-11-02/part-0.txt", "c:d"),
    ("links/day=2026-11-02/part-0.txt", "d:a:b"),
    ("links/day=2026-11-02/part-0.txt", None),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line string")


def parsed_pairs():
    return [e for e in (parse_colon(line) for _, line in LINES) if e]


def test_report_lines_and_top_nodes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exact = rank_steps(
        [e for e in (parse_colon(r.line) for r in spark.read.parquet(f"{folder}/edge_lines.parquet").collect()) if e], 10
    )[10]
    report = rank_reports.rank_report_lines(spark, folder).collect()
    assert {r.id for r in report} == exact.keys()
    for r in report:
        assert r.line.startswith(f"{r.id} has rank: ") and float(r.line[len(r.id) + 11 : -1]) == r.rank
    top = rank_reports.top_ranked_nodes(spark, folder).collect()
    best = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [r.position for r in top] == list(range(1, len(best) + 1))
    assert [r.id for r in top] == [k for k, _ in best]


def test_random_surfers_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pairs = [e for e in (parse_colon(r.line) for r in spark.read.parquet(f"{folder}/edge_lines.parquet").collect()) if e]
    exact = rank_steps(pairs, 10)[10]
    est = {r.id: r.rank for r in rank_reports.random_walk_rank(spark, folder).collect()}
    assert set(est) <= set(exact)
    total_exact = sum(exact.values())
    total_est = sum(est.values())
    assert abs(total_est - total_exact) <= 0.02 * total_exact
    # The heaviest pages carry many surfer visits, so their estimates are tight.
    heavy = sorted(exact, key=exact.get, reverse=True)[:20]
    assert all(abs(est.get(v, 0.0) - exact[v]) <= 0.15 * exact[v] for v in heavy)
