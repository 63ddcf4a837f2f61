"""Graph-shape operators over an edge relation ``src, dst`` (one row per link line).

Every operator is a grouping or a projection that Spark runs with partial
(map-side) aggregation, so a page that sources or receives a large share of all
lines never lands in one task as raw rows. Optional ``keys`` columns (a crawl
day, say) make each operator run independently per key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_ONLY = "source_only"
DANGLING = "dangling"
LINKED = "linked"


def edge_counts(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct links with their multiplicity: ``keys..., src, dst, copies``.

    Direction matters and self-loops are links. An input ``copies`` column is
    summed; otherwise each row counts once.
    """
    weight = F.sum("copies") if "copies" in edges.columns else F.count(F.lit(1))
    return edges.groupBy(*keys, "src", "dst").agg(weight.cast("bigint").alias("copies"))


def distinct_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repeated ``(src, dst)`` pairs removed: ``keys..., src, dst``."""
    return edges.select(*keys, "src", "dst").distinct()


def out_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per source: ``out_degree`` (lines, repeats counted, the retain rule's
    degree), ``distinct_targets`` (the prune rule's degree) and ``self_loops``."""
    counts = edge_counts(edges, keys)
    return counts.groupBy(*keys, F.col("src").alias("id")).agg(
        F.sum("copies").alias("out_degree"),
        F.count(F.lit(1)).alias("distinct_targets"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("copies")).otherwise(F.lit(0))).alias("self_loops"),
    )


def in_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per target: ``in_degree`` (lines, repeats counted) and ``distinct_sources``."""
    counts = edge_counts(edges, keys)
    return counts.groupBy(*keys, F.col("dst").alias("id")).agg(
        F.sum("copies").alias("in_degree"),
        F.count(F.lit(1)).alias("distinct_sources"),
    )


def adjacency(edges: DataFrame, distinct: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Neighbour lists ``keys..., id, neighbors``, sorted by code point.

    With ``distinct=False`` a target appears once per line (the retain rule's
    list); with ``distinct=True`` once per source (the prune rule's set). Lines
    are first collapsed to counted links so repeats travel as one row.
    """
    counts = edge_counts(edges, keys)
    return neighbour_lists(counts.withColumn("copies", F.lit(1)) if distinct else counts, keys)


def neighbour_lists(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sorted lists ``keys..., id, neighbors`` from counted links, which may have several rows each."""
    piece = F.array_repeat(F.col("dst"), F.col("copies").cast("int"))
    return counts.groupBy(*keys, F.col("src").alias("id")).agg(
        F.sort_array(F.flatten(F.collect_list(piece))).alias("neighbors")
    )


def degree_histogram(degrees: DataFrame, degree_col: str) -> DataFrame:
    """How many pages have each degree: ``<degree_col>, pages, lines``."""
    return (
        degrees.groupBy(degree_col)
        .agg(F.count(F.lit(1)).alias("pages"))
        .withColumn("lines", F.col(degree_col) * F.col("pages"))
    )


def node_flags(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per page: ``is_source``, ``is_target`` and ``has_self_loop``.

    Each line yields a source row and a target row; the flags are then OR-ed
    per page, with partial aggregation before the shuffle.
    """
    both = edges.select(
        *keys,
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("id"),
                    F.lit(True).alias("s"),
                    F.lit(False).alias("t"),
                    (F.col("src") == F.col("dst")).alias("loop"),
                ),
                F.struct(
                    F.col("dst").alias("id"), F.lit(False).alias("s"), F.lit(True).alias("t"), F.lit(False).alias("loop")
                ),
            )
        ).alias("e"),
    )
    return both.groupBy(*keys, F.col("e.id").alias("id")).agg(
        F.bool_or("e.s").alias("is_source"),
        F.bool_or("e.t").alias("is_target"),
        F.bool_or("e.loop").alias("has_self_loop"),
    )


def role_of(is_source: Column, is_target: Column) -> Column:
    return F.when(is_source & is_target, F.lit(LINKED)).when(is_source, F.lit(SOURCE_ONLY)).otherwise(F.lit(DANGLING))


def node_roles(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every page with ``is_source, is_target, role, has_self_loop``; role is
    'source_only', 'dangling' or 'linked', the split that makes the retain and
    prune rules differ."""
    flags = node_flags(edges, keys)
    return flags.select(
        *keys,
        "id",
        "is_source",
        "is_target",
        role_of(F.col("is_source"), F.col("is_target")).alias("role"),
        "has_self_loop",
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different pages linked both ways, with the line count
    each way: ``node_a < node_b, a_to_b, b_to_a``.

    One grouping on the ordered pair, no self-join.
    """
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    forward = F.col("src") < F.col("dst")
    counted = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(lo.alias("node_a"), hi.alias("node_b"))
        .agg(
            F.count(F.when(forward, F.lit(1))).alias("a_to_b"),
            F.count(F.when(~forward, F.lit(1))).alias("b_to_a"),
        )
    )
    return counted.where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    Spark keeps only the best ``k`` rows of each partition before merging
    (TakeOrderedAndProject), so the final numbering sees at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position_col, *df.columns)


def tagged_counts(parts: dict[str, DataFrame], measures: dict[str, tuple[str, object]]) -> DataFrame:
    """One-row report from differently grained inputs without joining them.

    ``parts`` maps a tag to a DataFrame of boolean columns ``a`` and ``b``;
    their rows are stacked and counted in one global aggregate.
    ``measures`` maps an output name to ``(tag, condition)`` where condition
    is None (count every row of the tag) or a Column over ``a``/``b``.
    """
    stacked = None
    for tag, df in parts.items():
        piece = df.select(F.lit(tag).alias("tag"), F.col("a").cast("boolean"), F.col("b").cast("boolean"))
        stacked = piece if stacked is None else stacked.unionByName(piece)
    aggs = []
    for name, (tag, cond) in measures.items():
        hit = F.col("tag") == tag
        if cond is not None:
            hit = hit & cond
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(name))
    return stacked.agg(*aggs)
