"""Jobs without a plain-SQL statement, checked against tests/brute.py on the
smallest tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from linkrank.operators import ranking
from linkrank.plans import estimates, rank_reports, url_profiles

from brute import parse_colon, parse_state, parse_url, rank_steps


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(folder, name, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{name}.parquet'").fetchall()


def colon_edges(folder):
    out = []
    for (line,) in table(folder, "edge_lines", "line"):
        e = parse_colon(line)
        if e:
            out.append(e)
    return out


def test_rank_history_and_totals(spark, folder):
    edges = colon_edges(folder)
    retain = rank_steps(edges, 10)
    prune = rank_steps(edges, 10, "prune")
    got = defaultdict(dict)
    for r in rank_reports.rank_history(spark, folder).collect():
        got[r.step][r.id] = r.rank
    for k in range(11):
        assert got[k].keys() == retain[k].keys()
        assert all(close(got[k][i], retain[k][i]) for i in retain[k])
    totals = {(r.semantics, r.step): r for r in rank_reports.rank_step_totals(spark, folder).collect()}
    assert len(totals) == 22
    for rule, hist in (("retain", retain), ("prune", prune)):
        for k, ranks in enumerate(hist):
            row = totals[(rule, k)]
            assert row.nodes == len(ranks)
            if ranks:
                assert close(row.rank_sum, sum(ranks.values()), 1e-9)
                assert close(row.max_rank, max(ranks.values()))
            else:
                assert row.rank_sum is None and row.max_rank is None


def test_rank_until_stable(spark, folder):
    edges = colon_edges(folder)
    hist = rank_steps(edges, 200)
    k = 200
    for step in range(2, 201):
        if all(abs(hist[step][v] - hist[step - 1][v]) <= 1e-6 * hist[step][v] for v in hist[step]):
            k = step
            break
    rows = rank_reports.rank_until_stable(spark, folder).collect()
    assert {r.steps for r in rows} == {k}
    assert {r.id: r.rank for r in rows}.keys() == hist[k].keys()
    assert all(close(r.rank, hist[k][r.id]) for r in rows)


def test_damping_sweep_and_warm_start(spark, folder):
    edges = colon_edges(folder)
    rows = rank_reports.rank_damping_sweep(spark, folder).collect()
    for d in (0.80, 0.85, 0.90):
        exp = rank_steps(edges, 10, damping=d)[-1]
        got = {r.id: r.rank for r in rows if r.damping == d}
        assert got.keys() == exp.keys()
        assert all(close(got[i], exp[i]) for i in exp)
    accepted, _ = parse_state([line for (line,) in table(folder, "state_lines", "line")])
    start = {i: v[0] for i, v in accepted.items()}
    exp = rank_steps(edges, 10, start=start)[-1]
    got = {r.id: r.rank for r in rank_reports.warm_start_rank(spark, folder).collect()}
    assert got.keys() == exp.keys()
    assert all(close(got[i], exp[i]) for i in exp)


def test_damping_sweep_keeps_links_once(spark, monkeypatch):
    counts, release = [], ranking.LinkGraph.unpersist
    monkeypatch.setattr(ranking.LinkGraph, "unpersist", lambda g: counts.append(g.degrees.agg({"link_rows": "sum"}).first()[0]) or release(g))
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "d")]
    monkeypatch.setattr(rank_reports, "colon_edges", lambda *_: spark.createDataFrame(edges, "src string, dst string"))
    for steps in (0, 1, 4):
        rows = rank_reports.rank_damping_sweep(spark, "", (0.5, 0.9), steps).collect()
        for d in (0.5, 0.9):
            exp = rank_steps(edges, steps, damping=d)[-1]
            got = {r.id: r.rank for r in rows if r.damping == d}
            assert got.keys() == exp.keys() and all(close(got[i], exp[i]) for i in exp)
    assert counts == [4, 4, 4]


def test_daily_snapshots_and_changes(spark, folder):
    per_day = defaultdict(list)
    for file, line in table(folder, "edge_lines", "file, line"):
        e = parse_colon(line)
        if e:
            per_day[file.split("day=")[1][:10]].append(e)
    snaps = {d: rank_steps(es, 10)[-1] for d, es in per_day.items()}
    got = defaultdict(dict)
    for r in rank_reports.daily_rank_snapshots(spark, folder).collect():
        got[str(r.day)][r.id] = r.rank
    assert got.keys() == snaps.keys()
    for d in snaps:
        assert got[d].keys() == snaps[d].keys()
    days = sorted(snaps)
    changes = {(str(r.day), r.id): r for r in rank_reports.rank_changes_between_days(spark, folder).collect()}
    expected = 0
    for prev, cur in zip(days, days[1:]):
        for i in snaps[cur].keys() | snaps[prev].keys():
            expected += 1
            row = changes[(cur, i)]
            assert close(row.rank, snaps[cur].get(i))
            assert close(row.previous_rank, snaps[prev].get(i))
            if i in snaps[cur] and i in snaps[prev]:
                assert close(row.change, snaps[cur][i] - snaps[prev][i], 1e-6)
            else:
                assert row.change is None
    assert len(changes) == expected
    prev, cur = days[-2], days[-1]
    both = snaps[cur].keys() & snaps[prev].keys()
    moves = sorted(((-abs(snaps[cur][i] - snaps[prev][i]), i) for i in both))[:100]
    movers = rank_reports.rank_top_movers(spark, folder).collect()
    assert [r.position for r in movers] == list(range(1, len(moves) + 1))
    # Ties in |change| may order differently by rounding; compare the sizes.
    assert [abs(r.change) for r in movers] == pytest.approx([-m for m, _ in moves], rel=1e-9)
    for r in movers:
        assert close(r.rank, snaps[cur][r.id]) and close(r.previous_rank, snaps[prev][r.id])


def state_edges(accepted):
    return [(i, n) for i, (_, nbrs) in accepted.items() for n in nbrs]


def test_url_rankings(spark, folder):
    edges = []
    for (line,) in table(folder, "url_lines", "line"):
        e = parse_url(line)
        if e:
            edges.append(e)
    exp = rank_steps(edges, 10, "prune")[-1]
    report = {r.id: r for r in url_profiles.rank_url_lines_report(spark, folder).collect()}
    assert report.keys() == exp.keys()
    for i, r in report.items():
        assert close(r.rank, exp[i])
        assert r.line.startswith(f"{i} has rank: ") and float(r.line[len(i) + 11 : -1]) == r.rank

    def host(u):
        if "://" not in u:
            return None
        h = u.split("://", 1)[1]
        for stop in "/?#":
            h = h.split(stop, 1)[0]
        h = "".join(c.lower() if "A" <= c <= "Z" else c for c in h)
        return h or None

    by_host = defaultdict(list)
    for i, v in exp.items():
        if host(i):
            by_host[host(i)].append(v)
    got = {r.host: r for r in url_profiles.rank_by_host(spark, folder).collect()}
    assert got.keys() == by_host.keys()
    for h, vals in by_host.items():
        assert got[h].pages == len(vals) and close(got[h].rank_sum, sum(vals), 1e-9)
    host_edges = {(host(s), host(d)) for s, d in edges if host(s) and host(d) and host(s) != host(d)}
    exp_hosts = rank_steps(sorted(host_edges), 10)[-1]
    got_hosts = {r.host: r.rank for r in url_profiles.rank_host_graph(spark, folder).collect()}
    assert got_hosts.keys() == exp_hosts.keys()
    assert all(close(got_hosts[h], exp_hosts[h]) for h in exp_hosts)
    lines_by_host = defaultdict(int)
    for s, _ in edges:
        if host(s):
            lines_by_host[host(s)] += 1
    rank_sums = {h: sum(v) for h, v in by_host.items()}
    total_rank, total_lines = sum(rank_sums.values()), sum(lines_by_host.values())
    shares = {r.host: r for r in url_profiles.host_rank_share(spark, folder).collect()}
    assert shares.keys() == rank_sums.keys() | lines_by_host.keys()
    for h, r in shares.items():
        assert close(r.rank_sum, rank_sums.get(h, 0.0), 1e-9) and r.lines == lines_by_host.get(h, 0)
        assert close(r.rank_share, rank_sums.get(h, 0.0) / total_rank, 1e-9)
        assert close(r.line_share, lines_by_host.get(h, 0) / total_lines, 1e-9)
        if r.lines:
            assert close(r.share_ratio, r.rank_share / r.line_share, 1e-9)
        else:
            assert r.share_ratio is None
    top = url_profiles.top_ranked_urls(spark, folder).collect()
    ranked = sorted(exp.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [r.position for r in top] == list(range(1, len(ranked) + 1))
    assert [r.rank for r in top] == pytest.approx([v for _, v in ranked], rel=1e-9)


def test_estimates_within_bounds(spark, folder):
    edges = colon_edges(folder)
    pages = {s for s, _ in edges} | {d for _, d in edges}
    est = estimates.approx_distinct_pages(spark, folder).first().pages_estimate
    assert abs(est - len(pages)) <= 0.05 * len(pages)
    targets = defaultdict(set)
    indeg = defaultdict(int)
    for s, d in edges:
        targets[s].add(d)
        indeg[d] += 1
    rows = {r.id: r.distinct_targets_estimate for r in estimates.approx_distinct_targets(spark, folder).collect()}
    assert rows.keys() == targets.keys()
    assert all(abs(rows[s] - len(t)) <= 0.05 * len(t) for s, t in targets.items())
    n = len(edges)
    heavy = {r.id: r.in_degree_estimate for r in estimates.approx_heavy_targets(spark, folder).collect()}
    for page, c in indeg.items():
        if c >= 0.001 * n:
            assert page in heavy
    for page, c in heavy.items():
        assert indeg[page] >= 0.0009 * n and abs(c - indeg[page]) <= 0.0001 * n
    ranks = sorted(rank_steps(edges, 10)[-1].values())
    for r in estimates.approx_rank_quantiles(spark, folder).collect():
        positions = [p for p, v in enumerate(ranks, 1) if close(v, r.rank)]
        assert positions and min(abs(p - r.quantile * len(ranks)) for p in positions) <= 0.005 * len(ranks) + 1
