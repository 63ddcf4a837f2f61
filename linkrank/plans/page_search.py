"""What a page search needs: the word index of the pages, and ranks by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import search_index, topic_ranks
from linkrank.plans.rank_reports import rank_retain_edges
from linkrank.session import new_run_folder
from linkrank.sources.tables import PAGE_COPIES, colon_edges, read_table

TOPICS = ("garden", "health", "music", "travel")


def build_index(copies: DataFrame, ranks: DataFrame, path: str) -> DataFrame:
    """Save the word index of page copies with each page's rank (``id, rank``) to a new folder, and read it back."""
    counts = search_index.word_counts(copies)
    index = counts.join(ranks.withColumnRenamed("id", "page"), "page", "left")
    search_index.save_index(index.select("term", "page", "text_count", "anchor_count", "rank"), path)
    return search_index.read_index(copies.sparkSession, path)


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages each word leads to, by page text and link text, with the pages' ranks."""
    copies = read_table(spark, tables_dir, PAGE_COPIES)
    return build_index(copies, rank_retain_edges(spark, tables_dir), f"{new_run_folder(spark, 'search-index')}/index")


def pages_about(copies: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """``id, topic``: the pages whose text has a topic as a word."""
    found = F.filter(F.array(*[F.when(search_index.holds_word(F.col("text"), t), F.lit(t)) for t in topics]), lambda t: t.isNotNull())
    return copies.select(F.col("page").alias("id"), F.explode(found).alias("topic"))


def topic_sensitive_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's rank per topic, with rank flowing only from pages about the topic."""
    about = pages_about(read_table(spark, tables_dir, PAGE_COPIES), TOPICS)
    return topic_ranks.topic_ranks(colon_edges(spark, tables_dir), about, TOPICS)
