"""Intermediate tables of the corpus operators, and connected components.

Tables go to the session's shared checkpoint folder, so a lost executor costs
only the tasks it was running, and later steps start from a short plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import new_run_folder


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, groups: DataFrame, *keys: str, ways: int = 16) -> DataFrame:
    """Inner join of many ``rows`` per key with few rows of ``groups`` per key.

    Every key is dealt to ``ways`` tasks, so one that holds a large part of the
    rows does not end up in a single task. ``groups`` is repeated for it, so keep
    it to the keys that matter.
    """
    way = F.pmod(F.xxhash64(*rows.columns), F.lit(ways))
    copies = groups.withColumn("way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return rows.withColumn("way", way).join(copies, [*keys, "way"]).drop("way")


def pairs_between_parts(members: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: pairs that meet under a key, lie in different parts and may reach the similarity.

    ``members`` has ``key, node, part, size, reach``: the size of the node's set,
    and how much of it a pair whose first common element is this key can share.
    Most members of a large key are in one part by now. Only the others are
    compared with the whole key, and of two nodes the smaller one must reach far
    enough for a partner of its own size. So members that have too little in
    common with anybody are never paired among themselves.
    """
    both = similarity / (1 + similarity)  # the share of both sizes together that a linked pair has in common
    members = members.withColumn("close", F.col("reach") >= 2 * both * F.col("size") - 1e-6)
    parts = members.groupBy("key", "part").agg(F.count("*").alias("count"), F.max("close").alias("close"))
    main = parts.groupBy("key").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.count("*").alias("parts"),
                                    F.max("close").alias("any_close"))
    members = saved(join_spread(members, main.where("parts > 1 and any_close").select("key", "main"), "key"), "open-members")
    others = members.where("part <> main").select(
        "key", F.explode(F.when(F.col("close"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("close"),
        F.col("node").alias("a"), F.col("part").alias("a_part"), F.col("size").alias("a_size"), F.col("reach").alias("a_reach"))
    return join_spread(members, others, "key", "close").where(
        (F.col("part") != F.col("a_part")) & ((F.col("part") == F.col("main")) | (F.col("a") < F.col("node")))
        & (F.least("reach", "a_reach") >= both * (F.col("size") + F.col("a_size")) - 1e-6)
    ).select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``id, component_id`` for every end of ``edges (a, b)``; the component is its smallest id.

    Alternates two star contractions: every node first hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Both are a
    grouped minimum (pre-aggregated before the shuffle) and a join, so a node
    with very many neighbours is never gathered into one row. The number of
    rounds grows with the logarithm of the longest chain.

    Rows with a null end and self-links are ignored; no rows give no rows. To add
    links to known components, pass ``component_links`` of them with the new
    links: this takes fewer rounds than the old links would.
    """
    edges = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-edges",
    )
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(edges.groupBy("a").agg(F.min("b").alias("b"))).where("a <> b").distinct()
        large = saved(large, "component-edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        after = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "component-edges")
        # Done when every node has one link and no node is both a member and a smallest id.
        roles = after.select("a", F.lit(1).alias("links"), F.lit(False).alias("least")).union(
            after.select("b", F.lit(0), F.lit(True)))
        open_nodes = roles.groupBy("a").agg(F.sum("links").alias("links"), F.max("least").alias("least"))
        edges = after
        if open_nodes.where("links > 1 or links = 1 and least").count() == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct()
    )


def component_links(components: DataFrame) -> DataFrame:
    """``a, b``: one link from each member of ``components (id, component_id)`` to its smallest id."""
    return components.where("id <> component_id").select(F.col("id").alias("a"), F.col("component_id").alias("b"))
