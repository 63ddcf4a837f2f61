"""Reports over the typed integer edge table ``link_pairs (src, dst)``.

Rows with a missing end are reported and then left out of every graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.sources.tables import LINK_PAIRS, read_table, typed_pairs


def link_pairs_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree (rows, repeats counted) of every id with a complete row."""
    pairs = typed_pairs(spark, tables_dir)
    both = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return both.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"), F.sum("e.i").cast("bigint").alias("in_degree")
    )


LINK_PAIRS_DEGREES_SQL = """
WITH p AS (SELECT src, dst FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM p UNION ALL SELECT dst, 0, 1 FROM p) GROUP BY id
"""


def link_pairs_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: null ends, complete rows, distinct and repeated rows, self-loops, pages."""
    rows = read_table(spark, tables_dir, LINK_PAIRS).select("src", "dst")
    complete = rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = graph.edge_counts(complete)
    pages = complete.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    a, b = F.col("a"), F.col("b")
    report = graph.tagged_counts(
        {
            "row": rows.select(F.col("src").isNull().alias("a"), F.col("dst").isNull().alias("b")),
            "edge": complete.select((F.col("src") == F.col("dst")).alias("a"), F.lit(False).alias("b")),
            "pair": pairs.select(F.lit(False).alias("a"), F.lit(False).alias("b")),
            "page": pages.select(F.lit(False).alias("a"), F.lit(False).alias("b")),
        },
        {
            "row_count": ("row", None),
            "null_src": ("row", a & ~b),
            "null_dst": ("row", ~a & b),
            "null_both": ("row", a & b),
            "edges": ("edge", None),
            "distinct_edges": ("pair", None),
            "self_loops": ("edge", a),
            "pages": ("page", None),
        },
    )
    return report.select(
        "row_count",
        "null_src",
        "null_dst",
        "null_both",
        "edges",
        "distinct_edges",
        (F.col("edges") - F.col("distinct_edges")).alias("repeated_rows"),
        "self_loops",
        "pages",
    )


LINK_PAIRS_QUALITY_SQL = """
WITH p AS (SELECT src, dst FROM link_pairs WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT (SELECT count(*) FROM link_pairs) AS row_count,
       (SELECT count(*) FROM link_pairs WHERE src IS NULL AND dst IS NOT NULL) AS null_src,
       (SELECT count(*) FROM link_pairs WHERE dst IS NULL AND src IS NOT NULL) AS null_dst,
       (SELECT count(*) FROM link_pairs WHERE src IS NULL AND dst IS NULL) AS null_both,
       (SELECT count(*) FROM p) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM p)) AS distinct_edges,
       (SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM p)) AS repeated_rows,
       (SELECT count(*) FROM p WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM (SELECT src AS id FROM p UNION SELECT dst FROM p)) AS pages
"""
