"""Shape reports of the colon edge-line graph: degrees, roles, pairs, summaries.

Each job takes the folder of input tables and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over a view named
``edge_lines``; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.sources.edge_lines import classify_edge_lines
from linkrank.sources.tables import EDGE_LINES, colon_edges, read_table

# Valid colon edge lines in SQL: source before the first ':', target after it.
EDGE_CTE = """
WITH split AS (
  SELECT file, line, fetched_at, strpos(line, ':') AS p FROM edge_lines
), e AS (
  SELECT file, substr(line, 1, p - 1) AS src, substr(line, p + 1) AS dst, fetched_at
  FROM split WHERE p > 1 AND p < length(line)
)
"""


def adjacency_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct targets of every source, sorted by code point, with their count."""
    adj = graph.adjacency(colon_edges(spark, tables_dir), distinct=True)
    return adj.select("id", "neighbors", F.size("neighbors").cast("bigint").alias("degree"))


ADJACENCY_SET_SQL = EDGE_CTE + """
SELECT src AS id, list_sort(list(DISTINCT dst)) AS neighbors, count(DISTINCT dst) AS degree
FROM e GROUP BY src
"""


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct directed link with the number of lines that carry it."""
    return graph.edge_counts(colon_edges(spark, tables_dir))


DISTINCT_EDGES_SQL = EDGE_CTE + "SELECT src, dst, count(*) AS copies FROM e GROUP BY src, dst"


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree of every source under both counting rules, with self-loops."""
    return graph.out_degrees(colon_edges(spark, tables_dir))


OUT_DEGREES_SQL = EDGE_CTE + """
SELECT src AS id, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets,
       count(*) FILTER (WHERE src = dst) AS self_loops
FROM e GROUP BY src
"""


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-degree of every target: lines and distinct linking pages."""
    return graph.in_degrees(colon_edges(spark, tables_dir))


IN_DEGREES_SQL = EDGE_CTE + """
SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS distinct_sources FROM e GROUP BY dst
"""


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of sources per out-degree (lines, repeats counted)."""
    degrees = graph.out_degrees(colon_edges(spark, tables_dir))
    return graph.degree_histogram(degrees, "out_degree")


OUT_DEGREE_HISTOGRAM_SQL = EDGE_CTE + """
SELECT out_degree, count(*) AS pages, out_degree * count(*) AS lines
FROM (SELECT src, count(*) AS out_degree FROM e GROUP BY src) GROUP BY out_degree
"""


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of targets per in-degree (lines, repeats counted)."""
    degrees = graph.in_degrees(colon_edges(spark, tables_dir))
    return graph.degree_histogram(degrees, "in_degree")


IN_DEGREE_HISTOGRAM_SQL = EDGE_CTE + """
SELECT in_degree, count(*) AS pages, in_degree * count(*) AS lines
FROM (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst) GROUP BY in_degree
"""


def top_out_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` sources with the most lines, ties by id."""
    degrees = graph.out_degrees(colon_edges(spark, tables_dir)).select("id", "out_degree")
    return graph.top_k(degrees, [F.col("out_degree").desc(), F.col("id").asc()], k)


TOP_OUT_DEGREE_SQL = EDGE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS position, id, out_degree
FROM (SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src)
ORDER BY out_degree DESC, id LIMIT 100
"""


def top_in_degree(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` targets with the most incoming lines, ties by id."""
    degrees = graph.in_degrees(colon_edges(spark, tables_dir)).select("id", "in_degree")
    return graph.top_k(degrees, [F.col("in_degree").desc(), F.col("id").asc()], k)


TOP_IN_DEGREE_SQL = EDGE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS position, id, in_degree
FROM (SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst)
ORDER BY in_degree DESC, id LIMIT 100
"""


def node_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as 'source_only', 'dangling' or 'linked', with a self-loop flag."""
    return graph.node_roles(colon_edges(spark, tables_dir))


ROLES_CTE = EDGE_CTE + """
, flags AS (
  SELECT id, bool_or(s) AS is_source, bool_or(t) AS is_target, bool_or(l) AS has_self_loop FROM (
    SELECT src AS id, true AS s, false AS t, src = dst AS l FROM e
    UNION ALL SELECT dst, false, true, false FROM e) GROUP BY id
)
"""

NODE_ROLES_SQL = ROLES_CTE + """
SELECT id, is_source, is_target,
       CASE WHEN is_source AND is_target THEN 'linked' WHEN is_source THEN 'source_only' ELSE 'dangling' END AS role,
       has_self_loop
FROM flags
"""


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different pages linking each other, with the line count each way."""
    return graph.reciprocal_pairs(colon_edges(spark, tables_dir))


RECIPROCAL_PAIRS_SQL = EDGE_CTE + """
, c AS (SELECT src, dst, count(*) AS n FROM e WHERE src <> dst GROUP BY src, dst)
SELECT f.src AS node_a, f.dst AS node_b, f.n AS a_to_b, b.n AS b_to_a
FROM c f JOIN c b ON f.src = b.dst AND f.dst = b.src WHERE f.src < f.dst
"""


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, valid lines, distinct links, self-loops and node roles."""
    lines = read_table(spark, tables_dir, EDGE_LINES).select("line")
    classified = classify_edge_lines(lines)
    edges = classified.where(F.col("reason").isNull()).select("src", "dst")
    pairs = graph.edge_counts(edges)
    flags = graph.node_flags(edges)
    a, b = F.col("a"), F.col("b")
    return graph.tagged_counts(
        {
            "line": classified.select(F.col("reason").isNull().alias("a"), F.lit(False).alias("b")),
            "pair": pairs.select((F.col("src") == F.col("dst")).alias("a"), F.lit(False).alias("b")),
            "node": flags.select(F.col("is_source").alias("a"), F.col("is_target").alias("b")),
        },
        {
            "lines": ("line", None),
            "valid_lines": ("line", a),
            "distinct_edges": ("pair", None),
            "self_loop_edges": ("pair", a),
            "nodes": ("node", None),
            "sources": ("node", a),
            "targets": ("node", b),
            "source_only": ("node", a & ~b),
            "dangling": ("node", ~a),
        },
    )


GRAPH_SUMMARY_SQL = ROLES_CTE + """
SELECT (SELECT count(*) FROM edge_lines) AS lines,
       (SELECT count(*) FROM e) AS valid_lines,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e WHERE src = dst)) AS self_loop_edges,
       (SELECT count(*) FROM flags) AS nodes,
       (SELECT count(*) FILTER (WHERE is_source) FROM flags) AS sources,
       (SELECT count(*) FILTER (WHERE is_target) FROM flags) AS targets,
       (SELECT count(*) FILTER (WHERE is_source AND NOT is_target) FROM flags) AS source_only,
       (SELECT count(*) FILTER (WHERE NOT is_source) FROM flags) AS dangling
"""
