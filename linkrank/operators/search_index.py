"""A word index of pages, saved so that looking up one word reads a small part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """The words of a text in lower case, repeats kept; null for a null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def holds_word(text: Column, word: str) -> Column:
    """Whether a text has ``word`` (in lower case) among its words; null for a null text."""
    return F.lower(text).rlike(rf"(?<![\p{{L}}\p{{M}}\p{{Nd}}])\Q{word}\E(?![\p{{L}}\p{{M}}\p{{Nd}}])")


def word_counts(copies: DataFrame) -> DataFrame:
    """``term, page, text_count, anchor_count`` from page copies ``page, text, links``.

    A word leads to a page if the page's text holds it, or the anchor of a link to
    the page, from any page. Links without a target and null texts, lists, links
    and anchors hold no words.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    texts = copies.select(F.explode(words(F.col("text"))).alias("term"), "page", one.alias("text_count"), none.alias("anchor_count"))
    link = copies.select(F.explode("links").alias("link")).where("link.target <> ''")
    anchors = link.select(F.explode(words(F.col("link.anchor"))).alias("term"), F.col("link.target").alias("page"), none, one)
    return texts.union(anchors).groupBy("term", "page").agg(F.sum("text_count").alias("text_count"), F.sum("anchor_count").alias("anchor_count"))


def _shelf(term: Column) -> Column:
    return F.substring(F.md5(term.cast("binary")), 1, 2)


def save_index(index: DataFrame, path: str) -> None:
    """Save rows with a ``term`` and a ``page`` to a new folder, on 256 shelves by the term's hash.

    Rows are dealt by shelf, term and page, so a very common word is written by
    several tasks, and every file covers a short range of words.
    """
    order = ["shelf", "term", "page"]
    rows = index.withColumn("shelf", _shelf(F.col("term"))).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.partitionBy("shelf").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("shelf")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word, whatever its case: reads its shelf only, and there the files that may hold it."""
    term = spark.range(1).select(F.lower(F.lit(word)).alias("term"), _shelf(F.lower(F.lit(word))).alias("shelf")).first()
    return spark.read.parquet(path).where((F.col("shelf") == term.shelf) & (F.col("term") == term.term)).drop("shelf")
