"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on,
with the columns of ``documents``; the last adds how each one was drawn. Between
stages the documents are saved, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm import decontamination, line_dedup, near_duplicates, quality, queries
from linkrank.llm.tables import read_documents, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.keep_good(docs, queries.trained_quality(spark, sf_dir), queries.GOOD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand elsewhere in the corpus out of texts, and update ``n_chars``.

    Of near copies only one will stay after the next stage. A repeated line is kept
    in the first document that stays, so no line is lost with a copy, and copies
    keep the same lines as the one that stays, so the next stage still finds them.
    """
    groups = saved(near_duplicates.near_duplicates(docs).select("id", "component_id"), "near-copies")
    repeats = saved(line_dedup.repeated_lines(docs, groups=groups).where("not kept"), "repeated-lines")
    return line_dedup.without_repeats(docs, repeats).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of a repeated id."""
    found = near_duplicates.near_duplicates(docs)
    gone = found.where("id <> component_id").select(F.col("id").alias("doc_id"))
    rows = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return rows
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    again = rows.join(repeated, "doc_id", "left_semi").withColumn("place", place).where("place = 1").select(docs.columns)
    return rows.join(repeated, "doc_id", "left_anti").select(docs.columns).union(again)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of whose words a twentieth or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.keep_clean(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and layouts approach their target shares."""
    drawn = queries.mixed_sources(docs).where("kept")
    return drawn.select("document.*", F.col("probability").alias("mix_probability"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
