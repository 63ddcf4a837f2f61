"""The corpus operators over a folder of input tables, with production settings.

Every function takes ``(spark, tables_dir)`` and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    decontamination,
    katz_model,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    paragraph_dedup,
    personal_data,
    quality,
    ranked_search,
    shared_passages,
    top_products,
)
from linkrank.llm.tables import read_documents, saved

#: Score from which a document counts as good.
GOOD = 0.7
#: Of four folds of labelled documents, the one that no model learns from.
HELD_OUT_FOLD = 2


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word runs; the smallest id of each stays."""
    found = near_duplicates.near_duplicates(read_documents(spark, tables_dir), words=3, similarity=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's log10 probability under a Katz model learnt from nine tenths of the documents."""
    docs = read_documents(spark, tables_dir)
    learn = quality.fold_of(F.col("doc_id"), 10) != 0
    found = katz_model.score_documents(docs.select("doc_id", "text", learn.alias("learn")))
    return found.select(F.col("id").alias("doc_id"), (quality.fold_of(F.col("id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repeated paragraph or passage, with its place and whether this copy stays.

    Whole paragraphs repeat each other if they are similar; passages of 50 words
    or more repeat word for word anywhere in a text, also across line ends.
    """
    docs = read_documents(spark, tables_dir)
    found = saved(paragraph_dedup.repeated_paragraphs(docs), "repeated-paragraphs")
    passages = shared_passages.shared_passages(docs, found.where("not kept").select("id", "start", "end"))
    return found.unionByName(passages).withColumnRenamed("id", "doc_id")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each text."""
    docs = read_documents(spark, tables_dir)
    found = personal_data.personal_data(docs, personal_data.train_on(docs))
    spans = F.col("spans")
    fixed = F.filter(spans, lambda s: s["fixed"])

    def count(kind):
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long")

    def written(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(written(fixed), 256).alias("base_sha256"), written(spans).alias("spans"),
    )


def trained_quality(spark: SparkSession, tables_dir: str) -> quality.FactorisationMachine:
    """The quality model, learnt from a bounded sample of the labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    labels = labels.where(quality.fold_of(F.col("doc_id"), 4) != HELD_OUT_FOLD).where("quality is not null")
    chosen = labels.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.TRAINING_ROWS)
    texts = read_documents(spark, tables_dir).select("doc_id", "text")
    return quality.train_on(texts.join(F.broadcast(chosen), "doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's quality score and whether it counts as good."""
    found = quality.score_documents(read_documents(spark, tables_dir), trained_quality(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), (quality.fold_of(F.col("id"), 4) == HELD_OUT_FOLD).alias("held_out"),
                        "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and detected licenses of each text."""
    words, found = licenses.license_statements(read_documents(spark, tables_dir))
    phrase = F.col("phrase")
    by_doc = found.groupBy("id").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("confidence").alias("score"),
    )
    return words.join(by_doc, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word",
        "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def mixed_sources(docs: DataFrame) -> DataFrame:
    """Balance sources and languages towards equal shares, and layouts towards prose."""
    return mixing.mix_documents(
        docs,
        keys={"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.layout_topic(F.col("text"))},
        targets={"source": 0.5, "lang": 0.7, "topic": {"prose": 0.8, "contact": 0.08, "notice": 0.07, "listing": 0.05}},
        keep=0.6,
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tokens, its probability in the balanced mix, and whether it was drawn."""
    return mixed_sources(read_documents(spark, tables_dir)).select(
        "document.doc_id", "source", "lang", "topic", "tokens", "probability", "kept")


def repeated_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line that occurs more than once, typing differences included."""
    return line_dedup.repeated_lines(read_documents(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text stands in benchmark items, and which."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = decontamination.benchmark_hits(read_documents(spark, tables_dir), benchmark)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, as whole numbers."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), top_products.scaled(F.col("embedding")).alias("vector"))
    return top_products.top_products(vectors, vectors.where("id % 100 = 0"), k=10)


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match the words of each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    docs = read_documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    return ranked_search.top_documents(docs, items, k=50).withColumnRenamed("id", "item_id")
