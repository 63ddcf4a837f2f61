"""Rankings in which links count unequally: by their text, or by who sets them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import ranking
from linkrank.operators.search_index import WORD
from linkrank.plans.url_profiles import host_edges
from linkrank.session import new_run_folder
from linkrank.sources.tables import PAGE_COPIES, read_table, url_edges


def anchor_links(copies: DataFrame) -> DataFrame:
    """``src, dst, copies`` per link of stored pages; ``copies`` is 1 + the words of its text.

    Links without a target are left out; a link without text counts once.
    """
    link = copies.select(F.col("page").alias("src"), F.explode("links").alias("link"))
    words = F.coalesce(F.regexp_count("link.anchor", F.lit(WORD)), F.lit(0))
    return link.where("link.target <> ''").select("src", F.col("link.target").alias("dst"), (words + 1).cast("long").alias("copies"))


def anchor_weighted_rank(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """Ranks of stored pages, where links with descriptive text pass on more than bare ones."""
    return ranking.rank(anchor_links(read_table(spark, tables_dir, PAGE_COPIES)), steps)


def _received(graph: ranking.LinkGraph, scores: DataFrame) -> DataFrame:
    """``id, rank``: the sum of the scores of the pages that link to a page."""
    return ranking.attach_ranks(graph, scores).groupBy(F.col("dst").alias("id")).agg(F.sum("rank").alias("rank"))


def _unit_length(scores: DataFrame) -> DataFrame:
    """Scores saved and scaled so that their squares sum to 1."""
    path = new_run_folder(scores.sparkSession, "link-scores")
    scores.write.parquet(path)
    saved = scores.sparkSession.read.schema(scores.schema).parquet(path)
    length = saved.agg(F.sqrt(F.sum(F.col("rank") * F.col("rank")))).first()[0]
    return saved.withColumn("rank", F.col("rank") / F.lit(length))


def score_hubs_and_authorities(links: DataFrame, rounds: int = 20, save_every: int = 5) -> DataFrame:
    """``id, hub, authority`` of every end of the distinct ``links (src, dst)``.

    In each round a page's authority is the sum of the hub scores that point to
    it, and its hub score the sum of the authorities it points to. Scaling
    changes no ratio, so scores are scaled only when they are saved. The links
    are cached once per direction; only scores are shuffled.
    """
    forward = ranking.link_graph(links, ranking.PRUNE)
    back = ranking.link_graph(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ranking.PRUNE)
    try:
        # Graphs with split sources read the scores twice, so every table is saved there.
        split = forward.hot is not None or back.hot is not None
        hubs = ranking.initial_ranks(forward)
        for k in range(1, rounds + 1):
            authorities = _received(forward, hubs)
            if split or k == rounds:
                authorities = _unit_length(authorities)
            hubs = _received(back, authorities)
            if split or k == rounds or k % save_every == 0:
                hubs = _unit_length(hubs)
    finally:
        forward.unpersist()
        back.unpersist()
    found = hubs.withColumnRenamed("rank", "hub").join(authorities.withColumnRenamed("rank", "authority"), "id", "full")
    return found.select("id", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))


def hub_authority_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs as link lists and as sources, by links between different hosts only."""
    return score_hubs_and_authorities(host_edges(url_edges(spark, tables_dir)).where("src_host <> dst_host").select("src", "dst"))
