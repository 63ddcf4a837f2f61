"""Ranks that start from, and are fed by, the pages about a topic only."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import ranking
from linkrank.operators.steps import saved


def topic_ranks(edges: DataFrame, about: DataFrame, topics: Sequence[str], steps: int = 10, damping: float = ranking.DEFAULT_DAMPING,
                save_every: int = ranking.DEFAULT_SAVE_EVERY) -> DataFrame:
    """``topic, id, rank`` of every page with a rank above 0 after ``steps`` steps.

    ``edges (src, dst)`` holds one row per link line, and ``about (id, topic)`` says
    which pages are about what. Sources about a topic start at 1 there, others at
    0. In each step a page receives the damped shares of the pages that link to it,
    and pages about the topic also get ``1 - damping``. A topic that every page is
    about gives the ranks of the retain rule.

    All topics share one run: a page's ranks travel side by side, so the links are
    stored once and each step shuffles once. Pages without links have no rank.
    """
    names = [f"t{i}" for i in range(len(topics))]
    graph = ranking.link_graph(edges, ranking.RETAIN)
    try:
        marks = [F.max(F.when(F.col("topic") == t, 1.0).otherwise(0.0)).alias(n) for t, n in zip(topics, names, strict=True)]
        pages = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        about = saved(about.where(F.col("topic").isin(*topics)).groupBy("id").agg(*marks).join(pages, "id", "left_semi"), "topic-pages")
        base = float(1 - Decimal(repr(float(damping))))
        fed = about.select("id", *[(F.lit(base) * F.col(n)).alias(n) for n in names])
        ranks = about.join(graph.sources(), "id", "left_semi").select("id", F.struct(*names).alias("rank"))
        for k in range(1, steps + 1):
            share = F.lit(float(damping)) * F.col("copies") / F.col("deg")
            sent = ranking.attach_ranks(graph, ranks).select(F.col("dst").alias("id"), *[(share * F.col(f"rank.{n}")).alias(n) for n in names])
            ranks = sent.union(fed).groupBy("id").agg(*[F.sum(n).alias(n) for n in names]).select("id", F.struct(*names).alias("rank"))
            # A graph with split sources reads the ranks twice, so every step is saved there.
            if graph.hot is not None or k % save_every == 0 or k == steps:
                ranks = saved(ranks, "topic-ranks")
        ranks = saved(ranks, "topic-ranks") if steps == 0 else ranks
    finally:
        graph.unpersist()
    each = F.array(*[F.struct(F.lit(t).alias("topic"), F.col(f"rank.{n}").alias("rank")) for t, n in zip(topics, names, strict=True)])
    return ranks.select("id", F.explode(each).alias("of")).where("of.rank > 0").select("of.topic", "id", "of.rank")
