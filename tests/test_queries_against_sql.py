"""Every query with a plain-SQL statement of its result, checked against DuckDB.

The tables come from ``$TEST_DATA_DIR/sf0.01`` and from the ``odd`` copy with
nulls, repeated rows and repeated keys. Doubles are compared with a relative
tolerance, since the two engines add in different orders.
"""

import math
import os

import duckdb
import pytest

from linkrank.plans import edge_ingest, edge_profiles, pair_reports, rank_reports, url_profiles

CASES = {
    "adjacency_set": (edge_profiles.adjacency_set, edge_profiles.ADJACENCY_SET_SQL),
    "graph_summary": (edge_profiles.graph_summary, edge_profiles.GRAPH_SUMMARY_SQL),
    "top_out_degree": (edge_profiles.top_out_degree, edge_profiles.TOP_OUT_DEGREE_SQL),
    "top_in_degree": (edge_profiles.top_in_degree, edge_profiles.TOP_IN_DEGREE_SQL),
    "distinct_edges": (edge_profiles.distinct_edges, edge_profiles.DISTINCT_EDGES_SQL),
    "out_degrees": (edge_profiles.out_degrees, edge_profiles.OUT_DEGREES_SQL),
    "in_degrees": (edge_profiles.in_degrees, edge_profiles.IN_DEGREES_SQL),
    "out_degree_histogram": (edge_profiles.out_degree_histogram, edge_profiles.OUT_DEGREE_HISTOGRAM_SQL),
    "in_degree_histogram": (edge_profiles.in_degree_histogram, edge_profiles.IN_DEGREE_HISTOGRAM_SQL),
    "node_roles": (edge_profiles.node_roles, edge_profiles.NODE_ROLES_SQL),
    "reciprocal_pairs": (edge_profiles.reciprocal_pairs, edge_profiles.RECIPROCAL_PAIRS_SQL),
    "parse_edge_lines": (edge_ingest.parse_edge_lines, edge_ingest.PARSE_EDGE_LINES_SQL),
    "quarantine_edge_lines": (edge_ingest.quarantine_edge_lines, edge_ingest.QUARANTINE_EDGE_LINES_SQL),
    "file_ingest_stats": (edge_ingest.file_ingest_stats, edge_ingest.FILE_INGEST_STATS_SQL),
    "late_edge_lines": (edge_ingest.late_edge_lines, edge_ingest.LATE_EDGE_LINES_SQL),
    "edge_lines_by_fetch_day": (edge_ingest.edge_lines_by_fetch_day, edge_ingest.EDGE_LINES_BY_FETCH_DAY_SQL),
    "url_graph_summary": (url_profiles.url_graph_summary, url_profiles.URL_GRAPH_SUMMARY_SQL),
    "parse_url_lines": (url_profiles.parse_url_lines, url_profiles.PARSE_URL_LINES_SQL),
    "quarantine_url_lines": (url_profiles.quarantine_url_lines, url_profiles.QUARANTINE_URL_LINES_SQL),
    "url_file_stats": (url_profiles.url_file_stats, url_profiles.URL_FILE_STATS_SQL),
    "host_link_counts": (url_profiles.host_link_counts, url_profiles.HOST_LINK_COUNTS_SQL),
    "link_pairs_degrees": (pair_reports.link_pairs_degrees, pair_reports.LINK_PAIRS_DEGREES_SQL),
    "link_pairs_quality": (pair_reports.link_pairs_quality, pair_reports.LINK_PAIRS_QUALITY_SQL),
    "rank_link_pairs": (rank_reports.rank_link_pairs, rank_reports.RANK_LINK_PAIRS_SQL),
    "rank_retain_edges": (rank_reports.rank_retain_edges, rank_reports.RANK_RETAIN_EDGES_SQL),
    "rank_prune_edges": (rank_reports.rank_prune_edges, rank_reports.RANK_PRUNE_EDGES_SQL),
    "rank_float32_edges": (rank_reports.rank_float32_edges, rank_reports.RANK_FLOAT32_EDGES_SQL),
    "compare_semantics": (rank_reports.compare_semantics, rank_reports.COMPARE_SEMANTICS_SQL),
    "daily_rank_snapshots": (rank_reports.daily_rank_snapshots, rank_reports.DAILY_RANK_SNAPSHOTS_SQL),
}

TABLES = ("edge_lines", "url_lines", "state_lines", "link_pairs")


def _plain(v):
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:19]
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple("" if isinstance(v, float) else repr(v) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    fn, sql = CASES[name]
    got = [tuple(_plain(v) for v in r) for r in fn(spark, folder).collect()]
    exp = [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(exp)
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
